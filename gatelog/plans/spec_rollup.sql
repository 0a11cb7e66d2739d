WITH documents AS MATERIALIZED (SELECT * FROM index_specs WHERE json_valid(spec_json)),
specs AS (
    SELECT spec_name,
        spec_json -> '$$.spec.dataSchema' AS s,
        s ->> '$$.granularitySpec.intervals[*]' AS intervals,
        lower(s ->> '$$.granularitySpec.queryGranularity') AS grain,
        s ->> '$$.parser.parseSpec.columns[*]' AS names,
        s ->> '$$.parser.parseSpec.timestampSpec.column' AS time_name,
        s ->> '$$.parser.parseSpec.dimensionsSpec.dimensions[*]' AS dims,
        from_json(s -> 'metricsSpec', '[{"name":"TEXT","type":"TEXT","fieldName":"TEXT"}]')
            AS metrics,
        replace(
            replace(regexp_escape(spec_json ->> '$$.spec.ioConfig.inputSpec.paths'), '\*', '[^/]*'),
            '\,', '|'
        ) AS path_pattern
    FROM documents
),
usable AS (
    SELECT *, unnest(metrics) AS metric
    FROM specs
    WHERE (s ->> 'dataSource') IS NOT NULL
        AND grain IN ('day', 'hour')
        AND list_has_all(names, dims || [time_name])
        AND list_unique([m.name FOR m IN metrics]) = len(metrics)
        AND list_bool_and([
            m.type = 'count'
            OR coalesce(m.type = 'longSum' AND list_contains(names, m.fieldName), false)
            FOR m IN metrics
        ])
),
taken AS (
    SELECT spec_name, grain, intervals, metric,
        string_split(raw_line, chr(9)) AS fields,
        regexp_extract(fields[list_position(names, time_name)], '^\d{4}-\d\d-\d\dT[\d:]{8}Z$$')
            AS stamp,
        coalesce(array_to_string([fields[list_position(names, d)] FOR d IN dims], chr(9)), '')
            AS dim_values,
        regexp_extract(fields[list_position(names, metric.fieldName)], '^-?\d{1,18}$$') AS amount
    FROM usable JOIN enriched_lines ON regexp_full_match(tsv_path, path_pattern)
    WHERE len(fields) = len(names)
)
SELECT spec_name,
    date_trunc(grain, try_strptime(stamp, '%Y-%m-%dT%H:%M:%SZ')) AS bucket_start,
    dim_values,
    metric.name AS metric,
    CAST(sum(if(metric.type = 'count', 1, coalesce(try_cast(amount AS BIGINT), 0))) AS BIGINT)
        AS total
FROM taken
WHERE bucket_start IS NOT NULL
    AND list_bool_or([stamp[:10] >= i[:10] AND stamp[:10] < i[12:] FOR i IN intervals])
GROUP BY ALL
