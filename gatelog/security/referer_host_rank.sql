WITH RECURSIVE edges AS MATERIALIZED ($referral_edges),
hosts AS MATERIALIZED (
    SELECT host, count(*) FILTER (incoming) AS in_degree,
        count(*) FILTER (NOT incoming) AS out_degree, count(*) OVER () AS n
    FROM (SELECT dst AS host, true AS incoming FROM edges UNION ALL SELECT src, false FROM edges)
    GROUP BY host
),
ranks AS (
    SELECT 0 AS pass, host, out_degree, 1 / n AS score FROM hosts
    UNION ALL
    SELECT pass + 1, host, r.out_degree,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(r.out_degree = 0, score, 0)) OVER () / n)
    FROM ranks r
    JOIN hosts USING (host)
    LEFT JOIN (
        SELECT dst AS host, sum(score / out_degree) AS inflow
        FROM ranks JOIN edges ON src = ranks.host GROUP BY dst
    ) USING (host)
    WHERE pass < 20
)
SELECT host, score, in_degree, hosts.out_degree FROM ranks JOIN hosts USING (host) WHERE pass = 20
