SELECT *, {category:pm25_avg} AS category
FROM positions
LEFT JOIN (
    SELECT location_id, median(pm25_avg) AS pm25_avg, max(window_start) AS latest_window
    FROM shown_last_24h
    GROUP BY ALL
) USING (location_id)
