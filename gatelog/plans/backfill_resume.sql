WITH loaded AS ($log_rows),
jobs AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE)
        AS built_by
    FROM proxy_log
),
requests AS ($last_rebuilds)
SELECT *
FROM ($rollup_of_requests)
JOIN (SELECT DISTINCT event_date, built_by FROM requests) USING (event_date)
