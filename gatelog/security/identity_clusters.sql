WITH RECURSIVE links AS (
    SELECT DISTINCT cs_username, c_ip FROM proxy_log
    WHERE cs_username IS NOT NULL AND c_ip IS NOT NULL
),
spokes AS (
    SELECT DISTINCT cs_username AS a, min(cs_username) OVER (PARTITION BY c_ip) AS b FROM links
),
neighbours AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT a AS cs_username, a AS origin FROM neighbours GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = cs_username WHERE origin < b
),
members AS (SELECT cs_username, min(origin) AS cluster_id FROM reached GROUP BY ALL),
clusters AS (
    SELECT cluster_id,
        count(DISTINCT cs_username) AS cluster_users, count(DISTINCT c_ip) AS cluster_ips
    FROM members JOIN links USING (cs_username) GROUP BY ALL
)
SELECT * FROM members JOIN clusters USING (cluster_id)
