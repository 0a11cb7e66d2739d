SELECT site, event_date, CAST(wait_days AS INTEGER) AS wait_days,
    count(*) FILTER (lag_days <= wait_days) AS arrived_rows,
    count(*) AS total_rows,
    arrived_rows / total_rows AS arrived_share
FROM (SELECT site, event_date, lag_days, unnest(range(9)) AS wait_days FROM ($log_rows))
WHERE event_date IS NOT NULL
GROUP BY 1, 2, 3
