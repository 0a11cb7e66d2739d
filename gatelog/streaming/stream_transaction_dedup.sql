WITH requests AS (
    SELECT *, nullif(x_bluecoat_transaction_uuid, '') AS id FROM ($log_rows)
    WHERE datetime IS NOT NULL
)
SELECT site, event_date,
    count(DISTINCT (datetime, id, if(id IS NULL, uuid, NULL))) AS request_count,
    count(*) - request_count AS duplicate_rows
FROM requests
GROUP BY 1, 2
