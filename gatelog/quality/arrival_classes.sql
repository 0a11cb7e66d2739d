SELECT run_date, site,
    CASE
        WHEN datetime IS NULL THEN 'unparseable'
        WHEN lag_days < 0 THEN 'future'
        WHEN lag_days > 5 THEN 'late_delta'
        ELSE 'in_window'
    END AS arrival_class,
    $traffic_totals,
    CAST(min(lag_days) AS INTEGER) AS min_lag,
    CAST(max(lag_days) AS INTEGER) AS max_lag
FROM ($log_rows)
GROUP BY ALL
