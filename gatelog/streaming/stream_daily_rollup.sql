WITH requests AS (SELECT * FROM ($log_rows) WHERE lag_days BETWEEN -1 AND 5)
$rollup_of_requests
