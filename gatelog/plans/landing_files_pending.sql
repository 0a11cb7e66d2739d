SELECT site, run_date, rel_path, string_split(rel_path, '/')[-1] AS file_name, site_location,
    max(size_bytes) AS size_bytes, max(modified_at) AS modified_at
FROM file_listing JOIN proxy_sites USING (site)
WHERE log_source = 'proxy' AND stage = 'local' AND $is_pending
GROUP BY ALL
