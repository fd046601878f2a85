SELECT
    location_id,
    year(date)::INTEGER AS year,
    count(*) AS days,
    avg(pm25_daily_avg) AS pm25_mean,
    quantile_cont(pm25_daily_avg, 0.98) AS pm25_p98,
    max(pm25_daily_avg) AS pm25_max,
    first(date ORDER BY pm25_daily_avg DESC, date) AS worst_date,
    count(*) FILTER (pm25_daily_avg > 15) AS who_exceed_days,
    count(*) FILTER (pm25_daily_avg > 35) AS epa_exceed_days
FROM daily
GROUP BY ALL
