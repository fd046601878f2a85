SELECT
    date,
    count(*) AS view_locations,
    count(f.pm25_daily_avg) AS file_locations,
    count(*) FILTER (v.pm25_daily_avg > 15) AS view_over_who,
    count(*) FILTER (f.pm25_daily_avg > 15) AS file_over_who
FROM daily v LEFT JOIN shown_daily f USING (location_id, date)
GROUP BY ALL
