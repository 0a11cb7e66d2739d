WITH stored AS (
    WITH requests AS (SELECT * FROM rollup_store)
    SELECT *, row(event_date, $dimensions) AS grp FROM ($rollup_of_requests)
),
logged AS (SELECT *, row(event_date, $dimensions) AS grp FROM ($daily_rollup)),
compared AS (
    SELECT coalesce(l.event_date, s.event_date) AS event_date, coalesce(l.site, s.site) AS site,
        l.cnt AS log_cnt, s.cnt AS store_cnt,
        l.cnt = s.cnt AND l.sc_bytes = s.sc_bytes AND l.cs_bytes = s.cs_bytes AS agree
    FROM logged l FULL JOIN stored s ON l.grp IS NOT DISTINCT FROM s.grp
)
SELECT event_date, site,
    count(*) FILTER (agree) AS groups_equal,
    count(*) FILTER (NOT agree) AS groups_differing,
    count(*) FILTER (store_cnt IS NULL) AS groups_log_only,
    count(*) FILTER (log_cnt IS NULL) AS groups_store_only,
    CAST(coalesce(sum(log_cnt), 0) AS BIGINT) AS log_cnt,
    CAST(coalesce(sum(store_cnt), 0) AS BIGINT) AS store_cnt
FROM compared
GROUP BY ALL
