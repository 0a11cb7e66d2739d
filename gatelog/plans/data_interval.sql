SELECT log_source, site, run_date,
    count(DISTINCT folder_date) AS day_count,
    coalesce(min(folder_date), run_date + 1) AS interval_start,
    coalesce(max(folder_date) + 1, run_date + 2) AS interval_end,
    interval_start || '/' || interval_end AS interval_text
FROM (SELECT DISTINCT log_source, site, run_date FROM file_listing)
LEFT JOIN ($listed_entries) USING (log_source, site, run_date)
GROUP BY log_source, site, run_date
