-- The records under the standard case rules, with staff ids and lineage.
SELECT line_id, run_date, site, site_location, rel_path, datetime, sc_bytes, cs_bytes, vid, vzeid,
    datetime AS event_datetime,
    'proxy' AS source,
    concat_ws('/', 'proxy', site, 'rawdata', strftime(run_date, '%Y/%m/%d'), rel_path) AS file_path,
    md5(file_path || ':' || line_id) AS uuid,
    f['cs_username'] AS cs_username,
    f['time_taken'] AS time_taken,
    f['c_ip'] AS c_ip,
    upper(f['x_cs_auth_domain']) AS x_cs_auth_domain,
    f['x_auth_credential_type'] AS x_auth_credential_type,
    f['s_supplier_name'] AS s_supplier_name,
    f['s_supplier_ip'] AS s_supplier_ip,
    f['s_supplier_country'] AS s_supplier_country,
    f['s_supplier_failures'] AS s_supplier_failures,
    lower(f['x_exception_id']) AS x_exception_id,
    upper(f['sc_filter_result']) AS sc_filter_result,
    lower(f['cs_referer']) AS cs_referer,
    upper(f['sc_status']) AS sc_status,
    upper(f['s_action']) AS s_action,
    upper(f['cs_method']) AS cs_method,
    lower(f['rs_content_type']) AS rs_content_type,
    lower(f['cs_uri_scheme']) AS cs_uri_scheme,
    lower(f['cs_host']) AS cs_host,
    f['cs_uri_port'] AS cs_uri_port,
    lower(f['cs_uri_path']) AS cs_uri_path,
    lower(f['cs_uri_query']) AS cs_uri_query,
    lower(f['cs_uri_extension']) AS cs_uri_extension,
    lower(f['cs_user_agent']) AS cs_user_agent,
    f['s_ip'] AS s_ip,
    upper(f['x_virus_id']) AS x_virus_id,
    f['x_virus_id'] AS virus_as_logged,
    lower(f['x_bluecoat_application_name']) AS x_bluecoat_application_name,
    lower(f['x_bluecoat_application_operation']) AS x_bluecoat_application_operation,
    f['cs_threat_risk'] AS cs_threat_risk,
    f['x_bluecoat_transaction_uuid'] AS x_bluecoat_transaction_uuid,
    f['x_icap_reqmod_header'] AS x_icap_reqmod_header,
    f['x_icap_respmod_header'] AS x_icap_respmod_header,
    f['r_ip'] AS r_ip,
    lower(f['cs_categories']) AS cs_categories,
    lower(f['cs_auth_group']) AS cs_auth_group
FROM ($proxy_records) r
LEFT JOIN ($current_users) u ON u.cs_username = r.f['cs_username']
