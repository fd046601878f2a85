SELECT
    m.sensor_id,
    m.location_id,
    CASE
        WHEN s.id IS NULL THEN 'unknown_sensor'
        WHEN m.location_id IS NULL THEN 'no_location'
        WHEN l.id IS NULL THEN 'unknown_location'
        WHEN m.location_id <> s.parent_location_id THEN 'other_location'
    END AS problem,
    s.parent_location_id AS listed_location_id,
    count(DISTINCT message_id) AS messages
FROM measurements m
LEFT JOIN api_sensors s ON s.id = m.sensor_id
LEFT JOIN api_locations l ON l.id = m.location_id
WHERE m.sensor_id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
