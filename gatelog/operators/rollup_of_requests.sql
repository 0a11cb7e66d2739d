-- The rollup of a table `requests` in which every row stands for `cnt` requests.
SELECT event_date, $dimensions,
    CAST(sum(cnt) AS BIGINT) AS cnt,
    CAST(sum(coalesce(sc_bytes, 0)) AS BIGINT) AS sc_bytes,
    CAST(sum(coalesce(cs_bytes, 0)) AS BIGINT) AS cs_bytes
FROM (
    SELECT event_date, cnt, sc_bytes, cs_bytes,
        nullif(COLUMNS(* EXCLUDE (event_date, cnt, sc_bytes, cs_bytes)), '')
    FROM (SELECT event_date, cnt, sc_bytes, cs_bytes, $dimensions FROM requests)
)
WHERE event_date IS NOT NULL
GROUP BY ALL
