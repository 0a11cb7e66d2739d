SELECT line_id, site, run_date, rel_path, raw_line,
    if(kind = 'record', 'bad_time', kind) AS reason,
    CAST(if(kind IN ('unknown_site', 'bad_quote'), NULL, len(fields)) AS INTEGER) AS fields_found,
    CAST(len(names) AS INTEGER) AS fields_expected
FROM ($classified_lines)
WHERE kind NOT IN ('blank', 'comment')
    AND line_id NOT IN (SELECT line_id FROM ($proxy_records) WHERE datetime IS NOT NULL)
