SELECT a.*, e.cs_username AS attributed_user, e.datetime AS seen_at
FROM (SELECT DISTINCT uuid, site, c_ip, datetime FROM proxy_log WHERE cs_username IS NULL) a
LEFT JOIN proxy_log e
    ON e.cs_username IS NOT NULL AND e.site = a.site AND e.c_ip = a.c_ip
    AND e.datetime BETWEEN a.datetime - INTERVAL 3600 SECOND AND a.datetime
QUALIFY row_number() OVER (PARTITION BY a.uuid ORDER BY e.datetime DESC, e.cs_username) = 1
