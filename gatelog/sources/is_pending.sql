-- Whether the file at rel_path still waits to be loaded, by the rule for its site_location.
CASE
    WHEN site_location = 'local' THEN NOT contains(string_split(rel_path, '/')[-1], '.processed')
    WHEN site_location IS NOT NULL THEN NOT contains(rel_path, '/') AND contains(rel_path, '.')
        AND NOT starts_with(rel_path, '.') AND NOT ends_with(rel_path, '.processed')
    ELSE false
END
