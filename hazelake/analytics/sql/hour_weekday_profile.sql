SELECT
    coalesce(listed_country, 'unknown') AS country,
    dayname(window_start) AS dow,
    hour(window_start)::INTEGER AS hour,
    count(*) AS windows,
    count(DISTINCT location_id) AS locations,
    avg(pm25_avg) AS pm25_mean,
    median(pm25_avg) AS pm25_median
FROM shown LEFT JOIN countries USING (location_id)
WHERE location_id IS NOT NULL
GROUP BY ALL
