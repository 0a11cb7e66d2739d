WITH bodies AS MATERIALIZED (
    SELECT dump_id, data_source, body_json FROM segment_dumps
    WHERE http_status = 200 AND json_valid(body_json)
),
intervals AS (
    SELECT dump_id, data_source, e.key AS interval_key, e.value AS members, e.type
    FROM bodies, json_each(body_json) e
    WHERE json_type(body_json) = 'OBJECT'
),
segments AS (
    SELECT dump_id, data_source, interval_key, e.key AS segment_id, e.type,
        e.value -> 'metadata' AS metadata
    FROM intervals, json_each(members) e
)
SELECT dump_id, interval_key, segment_id, data_source,
    try_strptime(split_part(metadata ->> 'interval', '/', 1), '%Y-%m-%dT%H:%M:%S.%gZ')
        AS interval_start,
    try_strptime(split_part(metadata ->> 'interval', '/', 2), '%Y-%m-%dT%H:%M:%S.%gZ')
        AS interval_end,
    metadata ->> 'version' AS segment_version,
    try_cast(regexp_extract(metadata ->> 'size', '^-?\d{1,18}$$') AS BIGINT) AS size_bytes,
    metadata ->> '$$.shardSpec.type' AS shard_type
FROM segments
WHERE dump_id NOT IN (
    SELECT dump_id FROM intervals WHERE type != 'OBJECT'
    UNION SELECT dump_id FROM segments WHERE type != 'OBJECT'
)
