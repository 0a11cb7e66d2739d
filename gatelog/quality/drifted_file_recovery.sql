WITH files AS (
    SELECT site, run_date, rel_path, l.*
    FROM ($layout_conformance) JOIN ($layout_fields) l ON len(names) = usual_fields
    WHERE drifted
),
lines AS (
    SELECT files.*, line_id, fields, well_quoted AND len(fields) = len(files.names) AS fits
    FROM files JOIN ($classified_lines) USING (site, run_date, rel_path)
    WHERE kind NOT IN ('blank', 'comment')
),
records AS MATERIALIZED (SELECT * FROM lines WHERE fits)
SELECT site, run_date, rel_path, layout, extra_field,
    count(*) FILTER (fits) AS record_lines,
    count(datetime) AS dated_lines,
    count(*) FILTER (NOT fits) AS rejected_lines
FROM lines LEFT JOIN (SELECT line_id, $named_values FROM records) USING (line_id)
GROUP BY ALL
