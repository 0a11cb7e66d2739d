SELECT line_id, web_server, run_date, datetime,
    nullif(m.client, '-') AS c_ip,
    lower(nullif(m.login, '-')) AS cs_username,
    vid,
    upper(pieces[1]) AS cs_method,
    pieces[2] AS cs_uri,
    pieces[3] AS protocol,
    m.status AS sc_status,
    CAST(nullif(m.bytes, '-') AS BIGINT) AS sc_bytes,
    lower(nullif(nullif(m.referer, '-'), '')) AS cs_referer,
    lower(nullif(nullif(m.agent, '-'), '')) AS cs_user_agent
FROM ($access_requests) r
LEFT JOIN ($current_users) u ON u.cs_username = nullif(r.m.login, '-')
