SELECT
    location_id, threshold, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
    avg(pm25_daily_avg) AS pm25_mean, max(pm25_daily_avg) AS pm25_peak
FROM (
    SELECT
        *,
        date - (row_number() OVER (PARTITION BY location_id, threshold ORDER BY date))::INTEGER
            AS island
    FROM (SELECT *, unnest(['WHO', 'EPA']) AS threshold, unnest([15, 35]) AS ceiling FROM daily)
    WHERE pm25_daily_avg > ceiling
)
GROUP BY location_id, threshold, island
