SELECT
    location_id, unnest(['WHO', 'EPA']) AS threshold, lat, lon, pm25_median,
    pm25_median > unnest([15, 35]) AS over_limit
FROM positions
LEFT JOIN (
    SELECT location_id, median(pm25_avg) AS pm25_median FROM shown_last_24h GROUP BY ALL
) USING (location_id)
