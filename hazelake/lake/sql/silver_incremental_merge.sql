SELECT
    n.location_id, n.ts_ts, n.message_id, n.sensor_id, n.parameter_id, n.value,
    CASE
        WHEN NOT n.from_topic THEN 'kept'
        WHEN o.ts_ts IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS outcome
FROM combined_silver n
LEFT JOIN silver o ON o.location_id IS NOT DISTINCT FROM n.location_id AND o.ts_ts = n.ts_ts
