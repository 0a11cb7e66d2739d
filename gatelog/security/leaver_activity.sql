WITH requests AS MATERIALIZED (
    SELECT l.*, d.snapshot_date, d.staff_status
    FROM ($log_rows) l
    ASOF JOIN (SELECT DISTINCT * FROM staff_directory) d
        ON d.vid = l.vid AND l.event_date >= d.snapshot_date
)
SELECT vid, min(snapshot_date) AS listed_left_on,
    min(datetime) AS first_seen, max(datetime) AS last_seen,
    $traffic_totals
FROM requests
WHERE staff_status = 'left'
GROUP BY vid
