SELECT *, avg(pm25_mean) OVER (ORDER BY window_start ROWS 7 PRECEDING) AS rolling_pm25
FROM (
    SELECT window_start, count(*) AS locations, avg(pm25_avg) AS pm25_mean
    FROM best_covered
    GROUP BY ALL
)
