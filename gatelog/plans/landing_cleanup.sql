WITH listed AS (
    SELECT *, run_dir || '/' || rel_path AS path
    FROM file_listing JOIN proxy_sites USING (site)
    WHERE log_source = 'proxy'
    QUALIFY bool_or(stage = 'enriched') OVER (PARTITION BY site, run_date)
)
SELECT site, run_date, 'rename' AS action_kind, path AS from_path, path || '.processed' AS to_path,
    EXISTS (
        SELECT 1 FROM listed o
        WHERE o.stage = 'local' AND o.site = l.site AND o.run_date = l.run_date
            AND o.path = l.path || '.processed'
    ) AS target_exists
FROM listed l
WHERE stage = 'local' AND $is_pending
UNION
SELECT site, run_date, 'delete', run_dir, NULL, NULL FROM listed WHERE stage = 'raw'
