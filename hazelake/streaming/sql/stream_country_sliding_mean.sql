SELECT
    coalesce(listed_country, 'unknown') AS country,
    start AS window_start,
    start + INTERVAL 1 HOUR AS window_end,
    count(*) AS readings,
    avg(value) AS pm25_mean,
    max(value) AS pm25_max
FROM (SELECT *, window_start - to_minutes(unnest([0, 15, 30, 45])) AS start FROM topic_silver)
LEFT JOIN countries USING (location_id)
WHERE parameter_id = 2 AND location_id IS NOT NULL
GROUP BY ALL
