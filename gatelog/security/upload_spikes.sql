WITH days AS (
    SELECT cs_username, event_date, CAST(sum(if(cs_bytes > 0, cs_bytes, 0)) AS BIGINT) AS sent_bytes
    FROM ($log_rows)
    WHERE cs_username IS NOT NULL AND datetime IS NOT NULL
        AND sc_filter_result IS DISTINCT FROM 'DENIED'
    GROUP BY ALL
)
SELECT d.*, count(*) AS baseline_days, avg(b.sent_bytes) AS baseline_mean
FROM days d
JOIN days b ON b.cs_username = d.cs_username AND d.event_date - b.event_date BETWEEN 1 AND 14
GROUP BY 1, 2, 3
HAVING baseline_days >= 3 AND d.sent_bytes >= 1000000 AND d.sent_bytes > 10 * baseline_mean
