WITH requests AS (SELECT * FROM rollup_store)
SELECT event_date, rows_before, count(*) AS rows_after,
    CAST(ceil(count(*) / 5000000) AS BIGINT) AS shard_count,
    $stored_totals
FROM ($rollup_of_requests)
JOIN (SELECT event_date, count(*) AS rows_before FROM rollup_store GROUP BY ALL) USING (event_date)
GROUP BY ALL
