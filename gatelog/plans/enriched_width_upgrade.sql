SELECT line_id, tsv_path,
    if(
        len(fields) = 68,
        raw_line,
        array_to_string(fields[:51], chr(9)) || repeat(chr(9), 12)
            || array_to_string(fields[52:], chr(9)) || repeat(chr(9), 3)
    ) AS tsv_line,
    len(fields) = 54 AS upgraded
FROM (SELECT *, string_split(raw_line, chr(9)) AS fields FROM enriched_lines)
WHERE len(fields) IN (54, 68)
