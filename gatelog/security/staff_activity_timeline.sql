WITH events AS (
    SELECT vid, datetime, log_source, sent_bytes FROM ($source_records)
    UNION ALL
    SELECT vid, datetime, 'proxy', cs_bytes FROM proxy_log
)
SELECT vid, CAST(datetime AS DATE) AS event_date,
    count(*) FILTER (log_source = 'proxy') AS proxy_cnt,
    count(*) FILTER (log_source = 'email') AS email_cnt,
    count(*) FILTER (log_source = 'vpn') AS vpn_cnt,
    count(*) FILTER (log_source = 'dlp') AS dlp_cnt,
    count(*) FILTER (log_source = 'usb') AS usb_cnt,
    count(*) FILTER (log_source = 'badge') AS badge_cnt,
    count(*) AS cnt,
    CAST(coalesce(sum(sent_bytes), 0) AS BIGINT) AS sent_bytes,
    min(datetime) AS first_seen,
    max(datetime) AS last_seen,
    first(log_source ORDER BY datetime, log_source) AS first_source,
    first(log_source ORDER BY datetime DESC, log_source) AS last_source
FROM events
WHERE vid IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
