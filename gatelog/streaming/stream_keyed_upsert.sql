SELECT site, uuid, line_id, datetime, cs_username, cs_host, cs_categories, sc_bytes, cs_bytes,
    count(*) OVER versions AS version_count
FROM ($valid_tsv_rows)
WHERE site IS NOT NULL AND uuid IS NOT NULL
WINDOW versions AS (PARTITION BY site, uuid)
QUALIFY line_id = max(line_id) OVER versions
