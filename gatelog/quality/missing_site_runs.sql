WITH listed AS (SELECT * FROM file_listing WHERE log_source = 'proxy'),
calendar AS (
    SELECT site, CAST(unnest((
        SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY) FROM listed
    )) AS DATE) AS run_date
    FROM proxy_sites
),
runs AS (
    SELECT site, run_date,
        CASE
            WHEN bool_or(stage = 'enriched') THEN 'enriched'
            WHEN bool_or(stage = 'raw') THEN 'not_enriched'
            WHEN bool_or(stage = 'local') THEN 'not_landed'
            ELSE 'no_input'
        END AS run_status
    FROM calendar LEFT JOIN listed USING (site, run_date)
    GROUP BY ALL
),
spells AS (
    SELECT *, count(*) FILTER (run_status = 'enriched') OVER (PARTITION BY site ORDER BY run_date)
        AS spell
    FROM runs
)
SELECT site, run_date, run_status,
    CAST(
        count(*) FILTER (run_status != 'enriched') OVER (PARTITION BY site, spell ORDER BY run_date)
        AS INTEGER
    ) AS days_behind
FROM spells
