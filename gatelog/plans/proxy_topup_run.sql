WITH chosen AS (
    SELECT site, run_date, rel_path, kind, fields, site_location,
        layout IS NOT NULL AS is_known,
        2 * line_id > min(line_id) OVER run + max(line_id) OVER run AS is_later,
        string_split(rel_path, '/')[-1] AS file_name,
        coalesce(list_bool_or([contains(file_name, d) FOR d IN new_schema]), false) AS is_new,
        if(is_new, 'B_V3', base_layout) AS layout,
        NOT is_new AND coalesce(list_bool_or([contains(file_name, d) FOR d IN magic_space]), false)
            AS extra_field
    FROM ($classified_lines)
    WINDOW run AS (PARTITION BY site, run_date)
),
judged AS MATERIALIZED (
    SELECT *, kind NOT IN ('blank', 'comment') AS is_data,
        is_data AND kind != 'bad_quote' AND coalesce(len(fields) = len(names), false) AS is_record
    FROM chosen LEFT JOIN ($layout_fields) USING (layout, extra_field)
    WHERE is_known AND $is_pending
),
records AS MATERIALIZED (SELECT * FROM judged WHERE is_record),
loads AS (
    SELECT site, run_date, rel_path, count(*) AS loaded,
        sum(sc_bytes) AS sc_bytes, sum(cs_bytes) AS cs_bytes
    FROM (SELECT *, $named_values FROM records)
    WHERE datetime IS NOT NULL
    GROUP BY ALL
),
files AS (
    SELECT site, run_date, rel_path, bool_or(is_later) AS came_again, count(*) AS line_count,
        count(*) FILTER (is_data AND NOT is_record) AS rejected,
        count(*) FILTER (is_record) AS record_count
    FROM judged
    GROUP BY ALL
)
SELECT site, run_date, rel_path, if(came_again, 2, 1) AS last_delivery,
    rel_path || '.processed' AS marked_path, line_count, rejected,
    record_count - coalesce(loaded, 0) AS undated, coalesce(loaded, 0) AS loaded,
    CAST(coalesce(sc_bytes, 0) AS BIGINT) AS sc_bytes,
    CAST(coalesce(cs_bytes, 0) AS BIGINT) AS cs_bytes
FROM files LEFT JOIN loads USING (site, run_date, rel_path)
