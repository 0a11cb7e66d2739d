SELECT DISTINCT uuid, site, run_date, cs_username,
    l.vid AS old_vid, u.vid AS new_vid, l.vzeid AS old_vzeid, u.vzeid AS new_vzeid
FROM proxy_log l LEFT JOIN ($current_users) u USING (cs_username)
WHERE l.vid IS DISTINCT FROM u.vid OR l.vzeid IS DISTINCT FROM u.vzeid
