WITH logged AS MATERIALIZED ($source_records),
events AS (
    SELECT vid, datetime, log_source, sent_bytes FROM logged WHERE log_source != 'dlp'
    UNION ALL
    SELECT vid, datetime, 'proxy', cs_bytes FROM proxy_log
)
SELECT i.line_id, e.log_source AS context_source, i.vid, i.datetime,
    count(*) FILTER (e.datetime <= i.datetime) AS cnt_before,
    count(*) FILTER (e.datetime > i.datetime) AS cnt_after,
    CAST(coalesce(sum(e.sent_bytes), 0) AS BIGINT) AS sent_bytes
FROM logged AS i
LEFT JOIN events AS e ON e.vid = i.vid
    AND e.datetime BETWEEN i.datetime - INTERVAL 1 HOUR AND i.datetime + INTERVAL 1 HOUR
WHERE i.log_source = 'dlp'
GROUP BY ALL
