-- Requests and bytes of a group of log rows.
count(*) AS cnt,
CAST(sum(coalesce(sc_bytes, 0)) AS BIGINT) AS sc_bytes,
CAST(sum(coalesce(cs_bytes, 0)) AS BIGINT) AS cs_bytes
