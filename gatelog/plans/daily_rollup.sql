WITH requests AS ($log_rows)
$rollup_of_requests
