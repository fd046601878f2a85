SELECT
    location_id,
    silver_rows,
    coalesce(windows, 0) AS gold_rows,
    coalesce(windows, 0) AS serving_rows,
    coalesce(view_days, 0) AS view_days,
    coalesce(who_exceed_days, 0) AS who_exceed_days,
    avg_pm25_30d,
    last_seen,
    pm25_avg AS latest_pm25,
    coalesce(file_days, 0) AS file_days
FROM (SELECT location_id, count(*) AS silver_rows FROM combined_silver GROUP BY ALL)
LEFT JOIN (SELECT location_id, count(*) AS windows FROM combined_gold GROUP BY ALL) USING (location_id)
LEFT JOIN (
    SELECT
        location_id,
        count(*) AS view_days,
        count(*) FILTER (date >= '2025-08-05' AND pm25_daily_avg > 15) AS who_exceed_days,
        avg(pm25_daily_avg) FILTER (date >= '2025-08-05') AS avg_pm25_30d
    FROM combined_daily
    GROUP BY ALL
) USING (location_id)
LEFT JOIN combined_latest USING (location_id)
LEFT JOIN (
    SELECT location_id, count(*) AS file_days FROM combined_shown_daily GROUP BY ALL
) USING (location_id)
WHERE location_id IS NOT NULL
