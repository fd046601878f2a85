SELECT
    coalesce(listed_country, 'unknown') AS country,
    date_trunc('month', date)::DATE AS month,
    count(DISTINCT location_id) AS locations,
    count(*) AS location_days,
    avg(pm25_daily_avg) AS pm25_mean,
    count(*) FILTER (pm25_daily_avg > 15) AS who_exceed_days,
    count(*) FILTER (pm25_daily_avg > 35) AS epa_exceed_days
FROM daily LEFT JOIN countries USING (location_id)
GROUP BY ROLLUP (country, month)
HAVING location_days > 0
