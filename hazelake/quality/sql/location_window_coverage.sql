SELECT
    location_id,
    count(*) AS windows,
    sum(samples)::BIGINT AS total_samples,
    count(DISTINCT event_date) AS days,
    min(window_start) AS first_window,
    max(window_start) AS last_window,
    windows / (date_diff('minute', first_window, last_window) / 15 + 1) AS coverage,
    windows >= 96 AS has_minimum
FROM shown
WHERE location_id IS NOT NULL
GROUP BY location_id
