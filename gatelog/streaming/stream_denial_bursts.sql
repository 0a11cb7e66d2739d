WITH placed AS (
    SELECT c_ip, datetime,
        time_bucket(INTERVAL 5 MINUTE, datetime) - to_minutes(unnest([0, 5])) AS window_start
    FROM ($log_rows)
    WHERE sc_filter_result = 'DENIED' AND c_ip IS NOT NULL AND lag_days BETWEEN -1 AND 5
)
SELECT c_ip, window_start, count(*) AS denied,
    min(datetime) AS first_seen, max(datetime) AS last_seen
FROM placed
GROUP BY ALL
HAVING count(*) >= 5
