WITH loaded AS ($log_rows),
jobs AS (SELECT max(run_date) AS built_by FROM proxy_log),
requests AS ($last_rebuilds)
$store_with_replaced_days
