WITH lines AS (SELECT * FROM ($classified_lines) WHERE layout IS NOT NULL),
usual AS (
    SELECT site, run_date, rel_path, CAST(len(fields) AS INTEGER) AS usual_fields
    FROM lines
    WHERE kind IN ('record', 'too_few', 'too_many')
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY site, run_date, rel_path ORDER BY count(*) DESC, usual_fields
    ) = 1
)
SELECT site, run_date, rel_path, layout, usual_fields,
    CAST(len(names) AS INTEGER) AS fields_expected,
    coalesce(usual_fields != len(names), false) AS drifted,
    count(*) FILTER (kind NOT IN ('blank', 'comment')) AS data_lines,
    count(*) FILTER (kind = 'record') AS record_lines
FROM lines LEFT JOIN usual USING (site, run_date, rel_path)
GROUP BY ALL
