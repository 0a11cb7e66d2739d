WITH names AS (
    SELECT stage, log_source, site, run_date, string_split(rel_path, '/')[-1] AS file_name
    FROM file_listing
)
SELECT * EXCLUDE (stage) FROM names WHERE stage = 'local' AND file_name != ''
EXCEPT
SELECT * EXCLUDE (stage) FROM names WHERE stage = 'raw'
