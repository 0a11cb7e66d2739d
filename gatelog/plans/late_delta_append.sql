SELECT if(lag_days > 5, 'delta', 'enriched') AS area, site, run_date,
    'date=' || coalesce(strftime(event_date, '%m-%d-%Y'), 'null') AS date_folder,
    $traffic_totals
FROM ($log_rows)
GROUP BY ALL
