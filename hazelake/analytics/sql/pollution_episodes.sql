WITH steps AS (
    SELECT
        *,
        lag(pm25_avg) OVER in_time >= 35.5
            AND lag(window_start) OVER in_time >= window_start - INTERVAL 3 HOUR AS continues
    FROM served
    WINDOW in_time AS (PARTITION BY location_id ORDER BY window_start)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE)
            OVER (PARTITION BY location_id ORDER BY window_start)
            AS episode
    FROM steps
    WHERE pm25_avg >= 35.5
)
SELECT
    location_id,
    min(window_start) AS episode_start,
    max(window_end) AS episode_end,
    count(*) AS windows,
    avg(pm25_avg) AS pm25_mean,
    max(pm25_avg) AS pm25_peak,
    first(window_start ORDER BY pm25_avg DESC, window_start) AS peak_window
FROM numbered
GROUP BY location_id, episode
