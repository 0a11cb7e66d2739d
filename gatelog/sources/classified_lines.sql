-- Every raw proxy line with its site's layout, its values and its kind.
SELECT *,
    regexp_full_match(raw_line || ' ', '(("[^"]*"|[^ "][^ ]*|) )+') AS well_quoted,
    list_transform(
        regexp_extract_all(raw_line || ' ', '("[^"]*"|[^ "][^ ]*|) ', 1),
        lambda f: nullif(nullif(if(starts_with(f, '"'), trim(f, '"'), f), ''), '-')
    ) AS fields,
    CASE
        WHEN replace(coalesce(raw_line, ''), ' ', '') = '' THEN 'blank'
        WHEN starts_with(raw_line, '#') THEN 'comment'
        WHEN layout IS NULL THEN 'unknown_site'
        WHEN NOT well_quoted THEN 'bad_quote'
        WHEN len(fields) < len(names) THEN 'too_few'
        WHEN len(fields) > len(names) THEN 'too_many'
        ELSE 'record'
    END AS kind
FROM proxy_lines LEFT JOIN ($site_layouts) USING (site)
