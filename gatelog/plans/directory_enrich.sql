SELECT uuid, site, datetime, cs_username, l.vid, d.vid IS NOT NULL AS in_directory,
    lower(company_name) AS company_name, org_unit, manager_vid
FROM proxy_log l LEFT JOIN ($latest_snapshot) d ON d.vid = l.vid
