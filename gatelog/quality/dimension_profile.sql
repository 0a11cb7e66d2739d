WITH cells AS (
    SELECT site,
        unnest(string_split('$dimensions', ', ')) AS dimension,
        nullif(unnest([$dimensions]), '') AS value
    FROM proxy_log
),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT site, dimension,
    CAST(sum(n) AS BIGINT) AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    count(value) AS distinct_count,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
