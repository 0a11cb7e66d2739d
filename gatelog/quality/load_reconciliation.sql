WITH records AS (
    SELECT line_id, vid, run_date - CAST(datetime AS DATE) AS lag_days FROM ($enriched_records)
)
SELECT site, run_date,
    count(*) AS line_count,
    count(*) FILTER (kind IN ('blank', 'comment')) AS skipped,
    count(*) FILTER (kind IN ('unknown_site', 'bad_quote', 'too_few', 'too_many')) AS rejected,
    count(*) FILTER (kind = 'record' AND lag_days IS NULL) AS undated,
    count(*) FILTER (lag_days < 0) AS future,
    count(*) FILTER (lag_days BETWEEN 0 AND 5) AS in_window,
    count(*) FILTER (lag_days > 5) AS late,
    count(vid) AS with_vid
FROM ($classified_lines) LEFT JOIN records USING (line_id)
GROUP BY ALL
