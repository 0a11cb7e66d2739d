SELECT site, x_bluecoat_transaction_uuid AS transaction_id,
    count(*) AS row_count,
    count(DISTINCT uuid) AS load_count,
    min(run_date) AS first_run,
    max(run_date) AS last_run,
    first(uuid ORDER BY run_date, uuid) AS kept_uuid,
    CAST(sum(coalesce(sc_bytes, 0)) AS BIGINT)
        - first(coalesce(sc_bytes, 0) ORDER BY run_date, uuid) AS extra_sc_bytes
FROM proxy_log
WHERE x_bluecoat_transaction_uuid != ''
GROUP BY ALL
HAVING count(*) >= 2
