SELECT
    d.location_id, d.date, d.pm25_daily_avg,
    count(n.location_id) AS neighbours,
    median(n.pm25_daily_avg) AS neighbour_median
FROM daily d
JOIN mapped_locations USING (location_id)
LEFT JOIN nearby_locations USING (location_id)
LEFT JOIN daily n ON n.location_id = other_id AND n.date = d.date
GROUP BY ALL
