SELECT
    d.location_id,
    d.date AS as_of,
    count(*) AS days,
    count(*) FILTER (p.pm25_daily_avg > 15) AS who_exceed_days,
    count(*) FILTER (p.pm25_daily_avg > 35) AS epa_exceed_days,
    avg(p.pm25_daily_avg) AS avg_pm25_30d
FROM daily d JOIN daily p ON p.location_id = d.location_id AND p.date BETWEEN d.date - 30 AND d.date
GROUP BY ALL
