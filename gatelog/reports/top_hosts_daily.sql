WITH hosts AS (
    SELECT event_date, site, cs_host,
        CAST(sum(cnt) AS BIGINT) AS cnt,
        CAST(sum(sc_bytes + cs_bytes) AS BIGINT) AS total_bytes,
        count(DISTINCT cs_username) AS user_count
    FROM rollup_store WHERE cs_host IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(
    row_number() OVER (PARTITION BY event_date, site ORDER BY total_bytes DESC, cs_host) AS INTEGER
) AS host_rank
FROM hosts
QUALIFY host_rank <= 10
