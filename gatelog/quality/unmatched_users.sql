WITH users AS ($current_users),
unmatched AS (
    SELECT l.cs_username, if(u.cs_username IS NULL, 'not_listed', 'no_vid') AS reason,
        count(*) AS cnt, count(DISTINCT site) AS site_count, max(datetime) AS last_seen
    FROM proxy_log l LEFT JOIN users u ON u.cs_username = l.cs_username
    WHERE l.cs_username IS NOT NULL AND u.vid IS NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT min(u.cs_username) FROM users u
    WHERE u.vid IS NOT NULL AND u.cs_username != m.cs_username
        AND lower(trim(u.cs_username, ' ')) = lower(trim(m.cs_username, ' '))
) AS near_match
FROM unmatched m
