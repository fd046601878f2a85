SELECT sheet, window_start, weekday_index, month, location_id, value
FROM (
    SELECT
        'trend' AS sheet,
        window_start,
        avg(avg(pm25_avg)) OVER (ORDER BY window_start ROWS 7 PRECEDING) AS value
    FROM best_covered
    GROUP BY window_start
    UNION ALL BY NAME
    SELECT
        'calendar' AS sheet,
        (dayofweek(date) + 1)::INTEGER AS weekday_index,
        month(date - dayofweek(date)::INTEGER)::INTEGER AS month,
        avg(pm25_daily_avg) AS value
    FROM shown_daily
    GROUP BY ALL
    UNION ALL BY NAME (
        SELECT 'leaderboard' AS sheet, location_id, who_exceed_days::DOUBLE AS value
        FROM leaderboard
        WHERE avg_pm25 > 0
        ORDER BY {ranked:avg_pm25} DESC, location_id
        LIMIT 25
    )
)
