SELECT site, run_date, event_date, c_ip, cs_username,
    min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS cnt
FROM ($log_rows)
WHERE c_ip IS NOT NULL AND cs_username IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
