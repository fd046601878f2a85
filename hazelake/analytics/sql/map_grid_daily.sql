SELECT
    cell_lat, cell_lon, date, count(*) AS locations, sum(readings)::BIGINT AS readings,
    avg(level) AS pm25_mean, max(level) AS pm25_max
FROM (
    SELECT
        floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, event_date AS date,
        location_id, avg(value) AS level, count(*) AS readings
    FROM silver
    WHERE parameter_id = 2 AND location_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
)
GROUP BY ALL
