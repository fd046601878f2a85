WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT location_id, sensor_id FROM measurements WHERE location_id IS NOT NULL
),
reach AS (
    SELECT location_id, location_id AS other_id FROM pairs
    UNION
    SELECT r.location_id, b.location_id
    FROM reach r JOIN pairs a ON a.location_id = r.other_id JOIN pairs b USING (sensor_id)
),
members AS (
    SELECT location_id, min(other_id) AS group_id FROM reach GROUP BY ALL
)
SELECT *
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT location_id) AS group_locations,
        count(DISTINCT sensor_id) AS group_sensors
    FROM members JOIN pairs USING (location_id)
    GROUP BY ALL
) USING (group_id)
