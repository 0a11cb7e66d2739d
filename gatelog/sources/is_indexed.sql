-- Whether a segment of the proxy store covers event_date.
EXISTS (
    SELECT 1 FROM ($segments_flat)
    WHERE data_source = 'proxy' AND interval_start < event_date + 1 AND interval_end > event_date
)
