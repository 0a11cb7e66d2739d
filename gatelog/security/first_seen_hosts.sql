WITH hosts AS (
    SELECT lower(cs_host) AS cs_host, min(datetime) AS first_seen,
        first(cs_username ORDER BY datetime, cs_username NULLS LAST) AS first_user,
        count(*) AS cnt, count(DISTINCT cs_username) AS user_count
    FROM proxy_log
    WHERE cs_host IS NOT NULL AND datetime IS NOT NULL
    GROUP BY 1
)
SELECT * FROM hosts h
WHERE NOT EXISTS (
    SELECT 1 FROM rollup_store s
    WHERE lower(s.cs_host) = h.cs_host AND s.event_date < CAST(h.first_seen AS DATE)
)
