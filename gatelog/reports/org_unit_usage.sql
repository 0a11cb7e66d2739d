WITH requests AS (
    SELECT *, (
        SELECT max(d.snapshot_date) FROM staff_directory d WHERE d.snapshot_date <= event_date
    ) AS snapshot_date
    FROM ($log_rows)
    WHERE datetime IS NOT NULL
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start,
    lower(company_name) AS company_name, org_unit,
    $traffic_totals,
    count(DISTINCT vid) AS staff_count
FROM requests LEFT JOIN (SELECT DISTINCT * FROM staff_directory) USING (snapshot_date, vid)
GROUP BY 1, 2, 3
