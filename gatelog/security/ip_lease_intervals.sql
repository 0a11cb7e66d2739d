WITH sightings AS (
    SELECT DISTINCT c_ip, datetime, cs_username FROM proxy_log
    WHERE c_ip IS NOT NULL AND datetime IS NOT NULL AND cs_username IS NOT NULL
),
marked AS (
    SELECT *, cs_username IS DISTINCT FROM
        lag(cs_username) OVER (PARTITION BY c_ip ORDER BY datetime, cs_username) AS changed
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY c_ip ORDER BY datetime, cs_username)
        AS interval_no
    FROM marked
)
SELECT c_ip, interval_no, cs_username,
    min(datetime) AS valid_from,
    max(datetime) AS last_seen,
    lead(min(datetime)) OVER (PARTITION BY c_ip ORDER BY interval_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY 1, 2, 3
