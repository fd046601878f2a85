SELECT *, {category:median_24h} AS category
FROM (
    SELECT
        location_id, window_start, count(*) OVER last_day AS windows,
        median(pm25_avg) OVER last_day AS median_24h
    FROM served
    WHERE pm25_avg <= 500
    WINDOW last_day AS (
        PARTITION BY location_id ORDER BY window_start RANGE INTERVAL 24 HOUR PRECEDING
    )
)
