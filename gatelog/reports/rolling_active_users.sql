WITH visits AS (
    SELECT DISTINCT site, cs_username, event_date,
        min(event_date) OVER (PARTITION BY site, cs_username) AS first_day
    FROM rollup_store
    WHERE site IS NOT NULL AND cs_username IS NOT NULL
)
SELECT d.site, d.event_date,
    count(*) FILTER (v.event_date = d.event_date) AS users_1d,
    count(DISTINCT cs_username) AS users_7d,
    count(*) FILTER (v.first_day = d.event_date) AS new_users
FROM (SELECT DISTINCT site, event_date FROM visits) d
JOIN visits v ON v.site = d.site AND v.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
