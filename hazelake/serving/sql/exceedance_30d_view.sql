SELECT
    location_id,
    count(*) FILTER (pm25_daily_avg > 15) AS who_exceed_days,
    count(*) FILTER (pm25_daily_avg > 35) AS epa_exceed_days,
    avg(pm25_daily_avg) AS avg_pm25_30d
FROM daily
WHERE date >= DATE '2025-08-02'
GROUP BY ALL
