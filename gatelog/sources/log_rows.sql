-- The enriched log with each row's event date and lag.
SELECT *, CAST(datetime AS DATE) AS event_date, run_date - event_date AS lag_days, 1 AS cnt
FROM proxy_log
