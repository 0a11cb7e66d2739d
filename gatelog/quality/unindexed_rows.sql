WITH judged AS (
    SELECT DISTINCT uuid, site, run_date, event_date, CAST(lag_days AS INTEGER) AS lag_days,
        CASE
            WHEN datetime IS NULL THEN 'undated'
            WHEN lag_days <= -2 THEN 'too_early'
            WHEN lag_days > 5 AND NOT $is_indexed THEN 'late_no_segment'
        END AS reason
    FROM ($log_rows)
)
SELECT * FROM judged WHERE reason IS NOT NULL
