-- The field names of each layout, without and with the extra field.
WITH b AS (
    SELECT string_split(
        'date time time_taken c_ip cs_username cs_auth_group x_exception_id sc_filter_result '
        || 'cs_categories cs_referer sc_status s_action cs_method rs_content_type cs_uri_scheme '
        || 'cs_host cs_uri_port cs_uri_path cs_uri_query cs_uri_extension cs_user_agent s_ip '
        || 'sc_bytes cs_bytes x_virus_id', ' ') AS b,
        ['x_bluecoat_application_name', 'x_bluecoat_application_operation'] AS application,
        ['x_bluecoat_transaction_uuid', 'x_icap_reqmod_header', 'x_icap_respmod_header'] AS tail,
        b[1:6] || ['s_supplier_name', 's_supplier_ip', 's_supplier_country', 's_supplier_failures']
            || b[7:] || application || ['cs_threat_risk'] || tail AS v2
),
plain AS (
    SELECT 'B' AS layout, b.b AS names FROM b
    UNION ALL SELECT 'B_V0', b.b || application || ['r_ip'] FROM b
    UNION ALL SELECT 'B_V1', b.b || application || tail FROM b
    UNION ALL SELECT 'B_V2', v2 FROM b
    UNION ALL SELECT 'B_V3', ['localtime'] || v2[3:5]
        || ['x_cs_auth_domain', 'x_auth_credential_type'] || v2[6:] || ['r_ip'] FROM b
    UNION ALL SELECT 'V', string_split(
        'timestamp s_action sc_status sc_bytes cs_method s_hierarchy cs_username c_ip c_port '
        || 'cs_host rs_content_type cs_bytes s_ip cs_uri_port cs_auth_group cs_categories '
        || 'cs_user_agent cs_url cs_uri', ' ')
)
SELECT layout, false AS extra_field, names FROM plain
UNION ALL
SELECT layout, true,
    string_split(replace(array_to_string(names, ' '), 'sc_status', 'empty sc_status'), ' ')
FROM plain
