SELECT
    message_id, sensor_id, location_id, parameter_id, ts_ts, value,
    row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ts, message_id) AS reading_no
FROM silver
WHERE ts_ts BETWEEN TIMESTAMP '2024-08-15' AND TIMESTAMP '2025-08-15'
