-- The well-formed access log lines: their parts `m`, time, and the three pieces of the request.
WITH matched AS (
    SELECT *, regexp_extract(
        raw_line,
        '(?s)^([^ ]+) [^ ]+ ([^ ]+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" (\d{3}) (-?\d{1,18}|-)'
        || '(?: "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?$$',
        ['client', 'login', 'stamp', 'request', 'status', 'bytes', 'referer', 'agent']
    ) AS m
    FROM access_lines
)
SELECT *,
    if(
        regexp_full_match(m.stamp, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}'),
        try_strptime(m.stamp, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC',
        NULL
    ) AS datetime,
    if(regexp_full_match(m.request, '[^ ]+ [^ ]+ [^ ]+'), string_split(m.request, ' '), NULL)
        AS pieces
FROM matched
WHERE m.status != ''
