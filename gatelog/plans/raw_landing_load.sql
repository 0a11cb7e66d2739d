WITH files AS (
    SELECT site, run_date, rel_path, count(*) AS line_count,
        string_agg(
            regexp_replace(coalesce(raw_line, ''), '[\r\n]', ' ', 'g') || chr(10), ''
            ORDER BY line_id
        ) AS content
    FROM proxy_lines JOIN proxy_sites USING (site)
    WHERE $is_pending
    GROUP BY ALL
)
SELECT * EXCLUDE (content), strlen(content) AS size_bytes, sha256(content) AS sha256 FROM files
