WITH files AS (
    SELECT site, run_date, rel_path, count(*) AS line_count,
        list(coalesce(raw_line, '') ORDER BY line_id) AS content
    FROM proxy_lines GROUP BY ALL
)
SELECT site, run_date, rel_path, line_count,
    first(run_date) OVER same AS original_run_date,
    first(rel_path) OVER same AS original_rel_path
FROM files
WINDOW same AS (PARTITION BY site, content ORDER BY run_date, rel_path)
QUALIFY row_number() OVER same > 1
