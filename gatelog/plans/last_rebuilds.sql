-- Run the index job on `loaded` for every date in `jobs`, and keep each day's last version.
SELECT l.*, j.built_by
FROM loaded l
JOIN jobs j
    ON l.run_date BETWEEN j.built_by - 6 AND j.built_by
    AND l.event_date BETWEEN j.built_by - 5 AND j.built_by
QUALIFY j.built_by = max(j.built_by) OVER (PARTITION BY l.event_date)
