WITH urls AS (
    SELECT line_id, site, datetime,
        f['s_action'] AS action,
        f['sc_status'] AS sc_status,
        sc_bytes AS bytes_in,
        cs_bytes AS bytes_out,
        f['cs_method'] AS cs_method,
        f['cs_username'] AS src_user,
        f['c_ip'] AS src_ip,
        f['cs_host'] AS dst_host,
        f['s_ip'] AS dst_ip,
        f['cs_uri_port'] AS dst_port,
        f['rs_content_type'] AS content_type,
        f['cs_auth_group'] AS auth_group,
        f['cs_categories'] AS category,
        f['cs_user_agent'] AS cs_user_agent,
        f['cs_uri'] AS cs_uri_path,
        f['cs_url'] AS url
    FROM ($proxy_records)
    WHERE layout = 'V'
)
SELECT * FROM ($split_urls)
