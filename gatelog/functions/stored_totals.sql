-- Requests and bytes of a group of rollup rows.
CAST(sum(cnt) AS BIGINT) AS cnt,
CAST(sum(sc_bytes) AS BIGINT) AS sc_bytes,
CAST(sum(cs_bytes) AS BIGINT) AS cs_bytes
