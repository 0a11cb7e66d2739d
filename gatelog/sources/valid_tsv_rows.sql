-- The enriched lines with 68 fields, as typed columns.
WITH named AS (
    SELECT line_id, tsv_path,
        unnest(string_split('$enriched_columns', ', ')) AS name,
        nullif(unnest(string_split(raw_line, chr(9))), '') AS value
    FROM enriched_lines
    WHERE len(string_split(raw_line, chr(9))) = 68
),
wide AS (PIVOT named ON name IN ($filled_columns) USING any_value(value) GROUP BY line_id, tsv_path)
SELECT * REPLACE (
    if(
        regexp_full_match(datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'),
        try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ'),
        NULL
    ) AS datetime,
    if(regexp_full_match(sc_bytes, '-?\d{1,18}'), CAST(sc_bytes AS BIGINT), NULL) AS sc_bytes,
    if(regexp_full_match(cs_bytes, '-?\d{1,18}'), CAST(cs_bytes AS BIGINT), NULL) AS cs_bytes
)
FROM wide
