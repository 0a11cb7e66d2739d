SELECT line_id, site, run_date, rel_path, datetime, c_ip, cs_username, vid, cs_host, cs_method,
    sc_status, sc_bytes, cs_bytes
FROM ($enriched_records)
WHERE $is_pending
