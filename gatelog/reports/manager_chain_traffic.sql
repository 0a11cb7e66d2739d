WITH RECURSIVE people AS ($latest_snapshot),
links AS (SELECT p.vid, m.vid AS boss FROM people p LEFT JOIN people m ON m.vid = p.manager_vid),
teams AS (
    SELECT vid AS member, vid AS head FROM people
    UNION
    SELECT member, boss FROM teams JOIN links ON links.vid = head WHERE boss IS NOT NULL
),
chains AS (
    SELECT vid, vid AS top_vid, 0 AS chain_length FROM links WHERE boss IS NULL
    UNION ALL
    SELECT l.vid, top_vid, chain_length + 1 FROM chains c JOIN links l ON l.boss = c.vid
),
traffic AS (SELECT vid AS member, $traffic_totals FROM proxy_log GROUP BY vid)
SELECT head AS vid, top_vid, chain_length,
    count(*) AS team_size,
    coalesce(max(cnt) FILTER (member = head), 0) AS own_cnt,
    CAST(coalesce(sum(cnt), 0) AS BIGINT) AS team_cnt,
    CAST(coalesce(sum(sc_bytes), 0) AS BIGINT) AS team_sc_bytes
FROM teams LEFT JOIN traffic USING (member) LEFT JOIN chains ON chains.vid = head
GROUP BY 1, 2, 3
