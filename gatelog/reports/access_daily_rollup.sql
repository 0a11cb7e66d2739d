SELECT CAST(datetime AS DATE) AS event_date, web_server,
    lower(string_split(pieces[2], '?')[1]) AS uri_path,
    m.status AS sc_status,
    count(*) AS cnt,
    CAST(sum(coalesce(try_cast(nullif(m.bytes, '-') AS BIGINT), 0)) AS BIGINT) AS sc_bytes,
    count(DISTINCT nullif(m.client, '-')) AS client_count
FROM ($access_requests)
WHERE datetime IS NOT NULL
GROUP BY ALL
