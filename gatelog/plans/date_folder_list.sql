WITH files AS (
    SELECT log_source, site, run_date, entry, folder_date, rel_path, max(size_bytes) AS size_bytes
    FROM ($listed_entries) WHERE NOT ignored GROUP BY ALL
)
SELECT log_source, site, run_date, entry, folder_date,
    folder_date || '_' || (folder_date + 1) AS day_interval,
    count(*) AS file_count,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes
FROM files
GROUP BY ALL
