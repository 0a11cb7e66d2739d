-- The records of the other logs' pending files, with their event time, staff id and sent bytes.
WITH usable AS (
    SELECT * REPLACE (coalesce(site_location, 'remote') AS site_location),
        regexp_escape(field_delimiter) AS d,
        '("[^"]*"|[^"' || d || '][^' || d || ']*|)' || d AS field
    FROM source_settings
    WHERE length(field_delimiter) = 1 AND field_delimiter != '"'
        AND len(list_distinct(field_names)) = len(field_names)
        AND list_has_all(field_names, [time_field, login_field])
        AND time_form IN ('iso', 'localtime', 'timestamp')
        AND regexp_full_match(coalesce(case_rules, '') || ',', ',|([^:,]*:(lower|uppp?er),)+')
),
split AS MATERIALIZED (
    SELECT *, list_transform(
        regexp_extract_all(raw_line || field_delimiter, field, 1),
        lambda f: nullif(nullif(if(starts_with(f, '"'), trim(f, '"'), f), ''), '-')
    ) AS fields
    FROM source_lines JOIN usable USING (log_source)
    WHERE list_contains(sites, site) AND $is_pending
        AND replace(raw_line, ' ', '') != '' AND NOT starts_with(raw_line, '#')
        AND regexp_full_match(raw_line || field_delimiter, '(' || field || ')+')
),
records AS MATERIALIZED (
    SELECT line_id, log_source, time_form,
        fields[list_position(field_names, time_field)] AS stamp,
        fields[list_position(field_names, login_field)] AS cs_username,
        fields[list_position(field_names, bytes_field)] AS amount
    FROM split
    WHERE len(fields) = len(field_names)
)
SELECT line_id, log_source, vid,
    CASE
        WHEN time_form = 'iso' AND regexp_full_match(stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ')
        WHEN time_form = 'localtime'
            AND regexp_full_match(stamp, '\[\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}\]')
            THEN try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S %z]') AT TIME ZONE 'UTC'
        WHEN time_form = 'timestamp' AND regexp_full_match(stamp, '\d{1,10}(\.\d{1,6})?')
            THEN make_timestamp(CAST(CAST(stamp AS DECIMAL(30, 6)) * 1000000 AS BIGINT))
    END AS datetime,
    if(regexp_full_match(amount, '-?\d{1,18}'), CAST(amount AS BIGINT), NULL) AS sent_bytes
FROM records LEFT JOIN ($current_users) USING (cs_username)
