SELECT
    l.id AS location_id, name, l.coordinates.latitude AS lat, l.coordinates.longitude AS lon,
    count(s.id) AS sensors,
    count(*) FILTER (s.parameter_id = 2) AS pm25_sensors
FROM pm25_locations l LEFT JOIN api_sensors s ON s.parent_location_id = l.id
WHERE country = 'XA' AND lon BETWEEN 10 AND 35 AND lat BETWEEN 10 AND 25
GROUP BY ALL
