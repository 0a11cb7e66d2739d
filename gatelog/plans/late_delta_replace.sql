SELECT site, run_date, 'date=' || strftime(event_date, '%m-%d-%Y') AS date_folder, uuid, datetime
FROM ($log_rows)
WHERE lag_days > 5
QUALIFY run_date = max(run_date) OVER (PARTITION BY site)
