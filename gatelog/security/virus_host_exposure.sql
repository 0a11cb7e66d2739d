WITH exposed AS (
    SELECT DISTINCT uuid, cs_host, c_ip, datetime, sc_bytes
    FROM proxy_log r
    WHERE x_virus_id IS NULL AND sc_filter_result IS DISTINCT FROM 'DENIED' AND c_ip IS NOT NULL
        AND EXISTS (
            SELECT 1 FROM proxy_log hit
            WHERE hit.x_virus_id IS NOT NULL AND hit.cs_host = r.cs_host
                AND abs(epoch_us(hit.datetime) - epoch_us(r.datetime)) <= 86400000000
        )
)
SELECT cs_host, c_ip, count(*) AS cnt,
    CAST(sum(coalesce(sc_bytes, 0)) AS BIGINT) AS sc_bytes,
    min(datetime) AS first_seen, max(datetime) AS last_seen
FROM exposed
GROUP BY ALL
