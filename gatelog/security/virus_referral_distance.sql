WITH RECURSIVE edges AS MATERIALIZED ($referral_edges),
reached(host, hops, virus_host) USING KEY (host) AS (
    SELECT DISTINCT lower(cs_host), 0, lower(cs_host) FROM proxy_log
    WHERE x_virus_id IS NOT NULL AND cs_host IS NOT NULL
    UNION ALL
    SELECT src, min(hops) + 1, min(virus_host)
    FROM reached JOIN edges ON dst = host
    WHERE src NOT IN (SELECT host FROM recurring.reached)
    GROUP BY src
)
SELECT * FROM reached
