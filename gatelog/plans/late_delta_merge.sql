WITH late AS (SELECT * FROM ($log_rows) WHERE lag_days > 5 AND $is_indexed),
requests AS (
    SELECT * FROM late
    UNION ALL BY NAME
    SELECT * FROM rollup_store SEMI JOIN late USING (event_date)
)
$store_with_replaced_days
