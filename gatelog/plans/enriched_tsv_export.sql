WITH texts AS (
    SELECT * REPLACE (
        strftime(insert_datetime, '%Y-%m-%dT%H:%M:%SZ') AS insert_datetime,
        strftime(event_datetime, '%Y-%m-%dT%H:%M:%SZ') AS event_datetime,
        strftime(datetime, '%Y-%m-%dT%H:%M:%SZ') AS datetime,
        CAST(sc_bytes AS TEXT) AS sc_bytes,
        CAST(cs_bytes AS TEXT) AS cs_bytes
    )
    FROM ($log_rows)
)
SELECT uuid,
    site || strftime(run_date, '/enriched/%Y/%m/%d/date=')
        || coalesce(strftime(event_date, '%m-%d-%Y'), 'null') AS folder,
    array_to_string(
        [regexp_replace(coalesce(v, ''), '[\t\r\n]', ' ', 'g') FOR v IN [$enriched_columns]], chr(9)
    ) AS tsv_line
FROM texts
