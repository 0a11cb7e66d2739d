WITH visits AS (
    SELECT DISTINCT cs_username, datetime, site FROM proxy_log
    WHERE cs_username IS NOT NULL AND datetime IS NOT NULL
),
neighbours AS (
    SELECT *, lag(site) OVER w AS from_site, lag(datetime) OVER w AS left_at
    FROM visits
    WINDOW w AS (PARTITION BY cs_username ORDER BY datetime, site)
)
SELECT cs_username, CAST(datetime AS DATE) AS event_date, from_site, site AS to_site,
    count(*) AS hop_count, min(datetime) AS first_hop
FROM neighbours
WHERE from_site != site AND datetime <= left_at + INTERVAL 600 SECOND
GROUP BY ALL
