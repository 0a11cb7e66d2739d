WITH hours AS (
    SELECT site, event_date + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT site, event_date FROM ($log_rows) WHERE datetime IS NOT NULL)
)
SELECT h.site, hour_start,
    count(uuid) AS cnt,
    count(*) FILTER (sc_filter_result = 'DENIED') AS denied,
    count(*) FILTER (regexp_full_match(sc_status, '5\d\d')) AS server_errors,
    count(DISTINCT cs_username) AS user_count,
    CAST(coalesce(sum(sc_bytes), 0) AS BIGINT) AS sc_bytes,
    CAST(coalesce(sum(cs_bytes), 0) AS BIGINT) AS cs_bytes
FROM hours h LEFT JOIN proxy_log l ON l.site = h.site AND date_trunc('hour', datetime) = hour_start
GROUP BY ALL
