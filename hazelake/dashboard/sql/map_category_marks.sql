SELECT location_id, {category:pm25_avg} AS category, lat, lon, pm25_avg
FROM positions
LEFT JOIN (
    SELECT location_id, median(pm25_avg) AS pm25_avg FROM shown_last_24h GROUP BY ALL
) USING (location_id)
