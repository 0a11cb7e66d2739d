-- The distinct edges from a referring host to another, requested host.
WITH urls AS (SELECT cs_referer AS url, lower(cs_host) AS dst FROM proxy_log)
SELECT DISTINCT lower(url_host) AS src, dst FROM ($split_urls) WHERE src != dst
