WITH urls AS (
    SELECT cs_referer, cs_referer AS url, count(*) AS cnt
    FROM proxy_log WHERE cs_referer IS NOT NULL GROUP BY cs_referer
)
SELECT *, url_host IS NOT NULL AS is_url FROM ($split_urls)
