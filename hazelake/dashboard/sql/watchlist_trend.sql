SELECT
    *,
    avg(pm25_mean) OVER (PARTITION BY list_id ORDER BY window_start ROWS 7 PRECEDING)
        AS rolling_pm25
FROM (
    SELECT list_id, window_start, count(*) AS locations, avg(pm25_avg) AS pm25_mean
    FROM shown JOIN (SELECT DISTINCT * FROM watchlists) USING (location_id)
    GROUP BY ALL
)
