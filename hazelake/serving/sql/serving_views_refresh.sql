WITH totals AS (
    SELECT location_id, count(*) AS days, sum(samples)::BIGINT AS samples FROM daily GROUP BY ALL
),
last_month AS (
    SELECT
        location_id,
        count(*) FILTER (pm25_daily_avg > 15) AS who_exceed_days,
        count(*) FILTER (pm25_daily_avg > 35) AS epa_exceed_days,
        avg(pm25_daily_avg) AS avg_pm25_30d
    FROM daily
    WHERE date >= DATE '2025-08-02'
    GROUP BY ALL
)
SELECT totals.*, last_month.* EXCLUDE (location_id), last_seen, pm25_avg AS latest_pm25
FROM totals LEFT JOIN last_month USING (location_id) JOIN latest USING (location_id)
