WITH chosen AS (
    SELECT line_id, site, fields, kind != 'record' AS recovered,
        string_split(rel_path, '/')[-1] AS file_name,
        coalesce(list_bool_or([contains(file_name, d) FOR d IN new_schema]), false) AS is_new,
        if(is_new, 'B_V3', base_layout) AS layout,
        NOT is_new AND coalesce(list_bool_or([contains(file_name, d) FOR d IN magic_space]), false)
            AS extra_field
    FROM ($classified_lines)
    WHERE kind IN ('record', 'too_few', 'too_many')
),
records AS MATERIALIZED (
    SELECT * FROM chosen JOIN ($layout_fields) USING (layout, extra_field)
    WHERE len(fields) = len(names)
)
SELECT line_id, site, layout, extra_field, datetime,
    f['c_ip'] AS c_ip,
    f['cs_username'] AS cs_username,
    lower(f['cs_host']) AS cs_host,
    upper(f['sc_status']) AS sc_status,
    sc_bytes, cs_bytes, recovered
FROM (SELECT *, $named_values FROM records)
