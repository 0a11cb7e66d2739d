WITH located AS (
    SELECT line_id, tsv_path,
        string_split(tsv_path, '/') AS p,
        p[4] AS site,
        CAST(try_strptime(p[6] || '-' || p[7] || '-' || p[8], '%Y-%m-%d') AS DATE) AS run_date,
        CAST(try_strptime(regexp_extract(p[9], '^date=\d\d-\d\d-\d{4}$$'), 'date=%m-%d-%Y') AS DATE)
            AS folder_date
    FROM enriched_lines
    WHERE regexp_full_match(tsv_path, '/lake/proxy/[^/]+/enriched/\d{4}/\d\d/\d\d/date=[^/]+/[^/]+')
)
SELECT l.site, run_date, folder_date,
    count(DISTINCT l.tsv_path) AS file_count,
    count(*) AS line_count,
    count(*) - count(v.line_id) AS invalid_lines,
    count(v.line_id) FILTER (
        v.site IS DISTINCT FROM l.site OR CAST(datetime AS DATE) IS DISTINCT FROM folder_date
    ) AS misfiled_lines
FROM located l LEFT JOIN ($valid_tsv_rows) v ON v.line_id = l.line_id
WHERE run_date IS NOT NULL
GROUP BY ALL
