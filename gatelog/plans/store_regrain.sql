SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start,
    nullif(site, '') AS site,
    nullif(vid, '') AS vid,
    nullif(cs_host, '') AS cs_host,
    nullif(sc_filter_result, '') AS sc_filter_result,
    $stored_totals,
    count(DISTINCT event_date) AS active_days
FROM rollup_store
GROUP BY 1, 2, 3, 4, 5
