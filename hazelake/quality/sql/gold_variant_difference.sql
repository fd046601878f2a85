SELECT
    location_id,
    count(*) AS plain_windows,
    count(pm25_avg) AS gated_windows,
    count(*) FILTER (samples < readings) AS mixed_windows,
    avg(level) AS plain_mean,
    avg(pm25_avg) AS gated_mean
FROM (
    SELECT location_id, window_start, avg(value) AS level, count(*) AS readings
    FROM silver
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN gold USING (location_id, window_start)
GROUP BY ALL
