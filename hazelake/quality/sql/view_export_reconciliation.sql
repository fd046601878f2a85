WITH plausible AS (
    SELECT * FROM gold WHERE pm25_avg <= 500
),
viewed AS (
    SELECT
        location_id, count(*) AS view_days, count(*) FILTER (pm25_daily_avg > 15) AS view_who_days
    FROM daily
    WHERE date >= DATE '2025-08-02'
    GROUP BY ALL
),
exported AS (
    SELECT location_id, count(*) AS export_days, count(*) FILTER (level > 15) AS export_who_days
    FROM (SELECT location_id, event_date, avg(pm25_avg) AS level FROM plausible GROUP BY ALL)
    WHERE location_id IS NOT NULL AND event_date >= (SELECT max(event_date) - 30 FROM plausible)
    GROUP BY ALL
)
SELECT
    location_id, view_days, export_days, view_who_days, export_who_days,
    coalesce(view_days = export_days AND view_who_days = export_who_days, false) AS agrees
FROM viewed FULL JOIN exported USING (location_id)
