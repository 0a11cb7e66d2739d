WITH entries AS (SELECT * FROM ($listed_entries) WHERE log_source = 'proxy')
SELECT DISTINCT index_date, entry || '/*' AS input_path, folder_date,
    (index_date - 5) || '/' || (index_date + 1) AS index_interval
FROM entries
JOIN (SELECT DISTINCT run_date AS index_date FROM entries)
    ON run_date BETWEEN index_date - 6 AND index_date
    AND folder_date BETWEEN index_date - 5 AND index_date
WHERE NOT ignored
