-- For lines with as many fields as names: a map `f` of the values, the event time and the counts.
map(names, fields) AS f,
CASE
    WHEN regexp_full_match(f['date'] || ' ' || f['time'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(f['date'] || ' ' || f['time'], '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(f['localtime'], '\[\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}\]')
        THEN try_strptime(f['localtime'], '[%d/%b/%Y:%H:%M:%S %z]') AT TIME ZONE 'UTC'
    WHEN regexp_full_match(f['timestamp'], '\d{1,10}(\.\d{1,6})?')
        THEN make_timestamp(CAST(CAST(f['timestamp'] AS DECIMAL(30, 6)) * 1000000 AS BIGINT))
END AS datetime,
if(regexp_full_match(f['sc_bytes'], '-?\d{1,18}'), CAST(f['sc_bytes'] AS BIGINT), NULL) AS sc_bytes,
if(regexp_full_match(f['cs_bytes'], '-?\d{1,18}'), CAST(f['cs_bytes'] AS BIGINT), NULL) AS cs_bytes
