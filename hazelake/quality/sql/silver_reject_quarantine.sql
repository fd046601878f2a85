SELECT
    b.message_id, b.location_id, b.ts,
    CASE
        WHEN b.ts_ts IS NULL THEN 'bad_time'
        WHEN b.lat IS NULL OR b.lon IS NULL THEN 'no_coordinates'
        WHEN b.value IS NULL THEN 'no_value'
        WHEN NOT b.is_usable THEN 'out_of_range'
        ELSE 'superseded'
    END AS reason,
    CASE WHEN b.is_usable THEN s.message_id END AS superseded_by,
    count(*) AS copies
FROM bronze b
LEFT JOIN silver s ON s.location_id IS NOT DISTINCT FROM b.location_id AND s.ts_ts = b.ts_ts
WHERE b.message_id IS DISTINCT FROM s.message_id
GROUP BY ALL
