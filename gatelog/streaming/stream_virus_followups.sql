WITH timely AS (SELECT * FROM ($log_rows) WHERE lag_days BETWEEN -1 AND 5)
SELECT DISTINCT h.uuid AS hit_uuid, f.uuid AS followup_uuid, h.c_ip, h.x_virus_id,
    h.datetime AS hit_time, f.datetime AS followup_time, f.cs_host
FROM timely h
JOIN timely f
    ON f.c_ip = h.c_ip
    AND f.datetime > h.datetime AND f.datetime <= h.datetime + INTERVAL 1800 SECOND
WHERE h.x_virus_id IS NOT NULL
    AND f.x_virus_id IS NULL AND f.sc_filter_result IS DISTINCT FROM 'DENIED'
