SELECT
    location_id, window_start, pm25_avg,
    avg(pm25_avg) OVER last_eight AS rolling_pm25,
    (count(*) OVER last_eight)::INTEGER AS points
FROM shown
WHERE location_id IS NOT NULL
WINDOW last_eight AS (PARTITION BY location_id ORDER BY window_start ROWS 7 PRECEDING)
