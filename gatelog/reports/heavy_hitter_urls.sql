SELECT site, cs_host, cs_uri_path,
    count(*) AS approx_cnt,
    CAST(sum(count(*)) OVER (PARTITION BY site) AS BIGINT) AS site_cnt
FROM proxy_log
WHERE cs_host IS NOT NULL AND cs_uri_path IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY approx_cnt * 500 >= site_cnt
