WITH days AS (
    SELECT lower(source) AS data_source, event_date,
        count(*) AS late_rows, count(DISTINCT run_date) AS run_count
    FROM ($log_rows) WHERE lag_days > 5 GROUP BY ALL
)
SELECT d.*, s.dump_id IS NOT NULL AS has_segment, interval_start, interval_end
FROM days d
LEFT JOIN ($segments_flat) s
    ON s.data_source = d.data_source
    AND interval_start < event_date + 1 AND interval_end > event_date
QUALIFY row_number() OVER (
    PARTITION BY d.data_source, event_date ORDER BY interval_start, interval_end
) = 1
