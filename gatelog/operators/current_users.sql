-- Every login's current row of the user lookup.
SELECT cs_username, vid, vzeid
FROM proxy_users
WHERE cs_username IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cs_username
    ORDER BY updated_at DESC NULLS LAST, vid DESC NULLS LAST, vzeid DESC NULLS LAST
) = 1
