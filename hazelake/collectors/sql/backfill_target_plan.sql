WITH sites AS (
    SELECT id, coordinates, (row_number() OVER (ORDER BY id))::INTEGER AS location_no
    FROM pm25_locations
    QUALIFY location_no <= 250
),
instruments AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY parent_location_id ORDER BY sensor_id))::INTEGER
            AS sensor_no,
        count(*) OVER (PARTITION BY parent_location_id) AS listed
    FROM pm25_sensors
    QUALIFY sensor_no <= 20
)
SELECT
    id AS location_id, sensor_id, location_no, sensor_no,
    if(sensor_id IS NULL, l.coordinates.latitude, s.coordinates.latitude) AS lat,
    if(sensor_id IS NULL, l.coordinates.longitude, s.coordinates.longitude) AS lon,
    greatest(listed - 20, 0) AS skipped_sensors
FROM sites l LEFT JOIN instruments s ON parent_location_id = id
