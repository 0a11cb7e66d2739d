SELECT uuid, site, run_date, event_date,
    CASE
        WHEN datetime IS NULL THEN 'quarantine'
        WHEN event_date > run_date THEN 'held'
        WHEN lag_days > 5 THEN 'delta'
        ELSE 'main'
    END AS route
FROM ($log_rows)
