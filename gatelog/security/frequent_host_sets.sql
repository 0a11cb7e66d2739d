WITH RECURSIVE visits AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cs_username, event_date) AS basket, cs_host
    FROM ($log_rows)
    WHERE cs_username IS NOT NULL AND datetime IS NOT NULL AND cs_host IS NOT NULL
),
subsets AS (
    SELECT basket, [cs_host] AS hosts FROM visits
    UNION ALL
    SELECT basket, hosts || [cs_host] FROM subsets JOIN visits USING (basket)
    WHERE cs_host > hosts[-1] AND len(hosts) < 4
),
counted AS (
    SELECT hosts, count(*) AS basket_count, (SELECT max(basket) FROM visits) AS baskets
    FROM subsets WHERE len(hosts) > 1 GROUP BY hosts
)
SELECT hosts[1] AS host_1, hosts[2] AS host_2, hosts[3] AS host_3, hosts[4] AS host_4,
    CAST(len(hosts) AS INTEGER) AS set_size, basket_count, basket_count / baskets AS support
FROM counted
WHERE basket_count >= 5 AND basket_count * 2000 >= baskets
