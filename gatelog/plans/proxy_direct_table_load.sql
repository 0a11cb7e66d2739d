SELECT * EXCLUDE (site_location, rel_path, virus_as_logged)
    REPLACE (lower(cs_username) AS cs_username, virus_as_logged AS x_virus_id)
FROM ($enriched_records)
