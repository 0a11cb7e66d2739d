SELECT * EXCLUDE (site_location, rel_path, virus_as_logged) FROM ($enriched_records)
