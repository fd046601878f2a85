SELECT
    location_id,
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    avg(value) AS pm25_avg,
    count(*) AS samples
FROM silver
GROUP BY ALL
