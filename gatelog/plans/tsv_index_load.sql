WITH requests AS (SELECT *, CAST(datetime AS DATE) AS event_date, 1 AS cnt FROM ($valid_tsv_rows))
$rollup_of_requests
