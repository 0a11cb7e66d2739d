WITH requests AS (
    SELECT *, count(*) OVER (PARTITION BY cs_username, event_date, cs_host) AS host_rows
    FROM ($log_rows)
    WHERE cs_username IS NOT NULL AND datetime IS NOT NULL
)
SELECT cs_username, event_date,
    $traffic_totals,
    count(*) FILTER (sc_filter_result = 'DENIED') AS denied,
    count(x_virus_id) AS virus_hits,
    count(DISTINCT cs_host) AS host_count,
    count(DISTINCT c_ip) AS ip_count,
    min(datetime) AS first_seen,
    max(datetime) AS last_seen,
    first(cs_host ORDER BY host_rows DESC, cs_host) FILTER (cs_host IS NOT NULL) AS top_host
FROM requests
GROUP BY ALL
