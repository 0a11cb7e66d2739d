-- One row per person in the newest snapshot of the staff directory.
SELECT DISTINCT * FROM staff_directory
WHERE snapshot_date = (SELECT max(snapshot_date) FROM staff_directory)
