SELECT
    page_id, record_no, 'airfeed' AS source, parameter_id, sensor_id,
    stated_location_id AS location_id, value,
    coordinates.latitude AS lat, coordinates.longitude AS lon, ts, ingested_at
FROM history_records JOIN pm25_sensors USING (sensor_id)
WHERE page_id IN (SELECT page_id FROM last_fetched_pages)
    AND ts_ts BETWEEN TIMESTAMP '2024-09-05' AND TIMESTAMP '2025-09-05'
