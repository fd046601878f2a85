SELECT
    location_id, window_start, pm25_avg, samples,
    {category:pm25_avg} AS category,
    hour(window_start)::INTEGER AS hour,
    dayname(window_start) AS dow,
    event_date AS date
FROM best_covered
