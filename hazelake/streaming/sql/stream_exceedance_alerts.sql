SELECT
    location_id,
    event_date AS date,
    if(avg(pm25_avg) > 35, 'EPA', 'WHO') AS threshold,
    avg(pm25_avg) AS pm25_daily_avg,
    count(*) AS windows
FROM topic_served
GROUP BY ALL
HAVING pm25_daily_avg > 15
