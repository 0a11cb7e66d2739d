SELECT CAST(grouping(event_date, site, sc_filter_result, application) AS INTEGER) AS totalled,
    event_date, site, sc_filter_result, application,
    $stored_totals,
    count(DISTINCT cs_username) AS user_count
FROM (SELECT *, x_bluecoat_application_name AS application FROM rollup_store)
GROUP BY CUBE (event_date, site, sc_filter_result, application)
HAVING count(*) > 0
