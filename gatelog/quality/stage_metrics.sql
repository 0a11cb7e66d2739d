WITH files AS (
    SELECT log_source, site, run_date, stage, rel_path,
        max(size_bytes) AS size_bytes, max(line_count) AS line_count
    FROM file_listing GROUP BY ALL
),
expected AS (
    SELECT *, unnest(['local', 'raw', 'enriched']) AS stage
    FROM (SELECT DISTINCT log_source, site, run_date FROM file_listing)
)
SELECT log_source, site, run_date, stage,
    count(rel_path) AS file_count,
    CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
    CAST(coalesce(sum(line_count), 0) AS BIGINT) AS total_lines,
    count(rel_path) - count(line_count) AS uncounted_files
FROM expected LEFT JOIN files USING (log_source, site, run_date, stage)
GROUP BY ALL
