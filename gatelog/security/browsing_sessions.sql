WITH marked AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY cs_username ORDER BY datetime)
        + INTERVAL 1800 SECOND AS opens
    FROM proxy_log
    WHERE cs_username IS NOT NULL AND datetime IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cs_username ORDER BY datetime)
        AS session_no
    FROM marked
)
SELECT cs_username, min(datetime) AS session_start, max(datetime) AS session_end,
    count(DISTINCT cs_host) AS host_count,
    count(*) FILTER (sc_filter_result = 'DENIED') AS denied,
    $traffic_totals
FROM numbered
GROUP BY cs_username, session_no
