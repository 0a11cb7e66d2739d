SELECT site, c_ip, first(cs_username ORDER BY datetime DESC, cs_username) AS cs_username,
    min(datetime) AS first_seen, max(datetime) AS last_seen, count(*) AS cnt
FROM ($log_rows)
WHERE c_ip IS NOT NULL AND cs_username IS NOT NULL AND event_date <= run_date + 1
GROUP BY 1, 2
