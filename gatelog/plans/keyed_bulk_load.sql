SELECT site, uuid, datetime, cs_username, cs_host, sc_bytes, cs_bytes,
    CAST(len(string_split(cs_categories, ';')) AS INTEGER) AS category_count,
    string_split(cs_categories, ';')[1] AS first_category
FROM ($valid_tsv_rows)
WHERE site IS NOT NULL AND uuid IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY site, uuid)
