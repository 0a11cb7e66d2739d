WITH requests AS (SELECT *, CAST(datetime AS DATE) AS event_date, 1 AS cnt FROM ($valid_tsv_rows))
SELECT event_date, site,
    event_date IN (SELECT event_date FROM requests WHERE datetime IS NOT NULL) AS rebuilt,
    count(*) AS store_rows,
    $stored_totals
FROM ($store_with_replaced_days)
GROUP BY 1, 2, 3
