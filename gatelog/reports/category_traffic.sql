WITH listed AS (
    SELECT *, list_distinct([
        nullif(lower(trim(c, ' ')), '') FOR c IN string_split(coalesce(cs_categories, ''), ';')
    ]) AS categories
    FROM ($log_rows)
    WHERE datetime IS NOT NULL
)
SELECT event_date, category,
    $traffic_totals,
    count(*) FILTER (sc_filter_result = 'DENIED') AS denied,
    count(DISTINCT cs_username) AS user_count
FROM (SELECT *, unnest(if(len(categories) = 0, [NULL], categories)) AS category FROM listed)
GROUP BY ALL
