WITH calls AS (
    SELECT DISTINCT c_ip, cs_host, date_trunc('second', datetime) AS called_at FROM proxy_log
    WHERE c_ip IS NOT NULL AND cs_host IS NOT NULL AND datetime IS NOT NULL
),
spaced AS (
    SELECT *, date_diff(
        'second', lag(called_at) OVER (PARTITION BY c_ip, cs_host ORDER BY called_at), called_at
    ) AS gap
    FROM calls
),
pairs AS (
    SELECT c_ip, cs_host, min(called_at) AS first_seen, max(called_at) AS last_seen,
        list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS gaps
    FROM spaced GROUP BY ALL
)
SELECT * EXCLUDE (gaps),
    len(gaps) AS gap_count,
    gaps[(len(gaps) + 1) // 2] AS median_gap,
    len([g FOR g IN gaps IF 10 * abs(g - median_gap) <= median_gap]) AS regular_gaps
FROM pairs
WHERE gap_count >= 10 AND median_gap >= 30 AND 5 * regular_gaps >= 4 * gap_count
