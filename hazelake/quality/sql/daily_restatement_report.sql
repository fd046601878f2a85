WITH known_by_midnight AS (
    SELECT * FROM usable
    WHERE location_id IS NOT NULL AND ingested_at_ts < event_date + INTERVAL 1 DAY
    QUALIFY row_number() OVER (
        PARTITION BY location_id, ts_ts ORDER BY ingested_at_ts DESC, message_id DESC
    ) = 1
),
first_daily AS (
    SELECT location_id, date, avg(level) AS first_avg, sum(readings)::BIGINT AS first_samples
    FROM (
        SELECT location_id, event_date AS date, window_start, avg(value) AS level, count(*) AS readings
        FROM known_by_midnight
        WHERE parameter_id = 2
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    location_id,
    date,
    first_avg,
    coalesce(first_samples, 0) AS first_samples,
    pm25_daily_avg AS final_avg,
    coalesce(samples, 0)::BIGINT AS final_samples,
    coalesce(first_avg > 15, false) <> coalesce(final_avg > 15, false) AS who_changed,
    coalesce(first_avg > 35, false) <> coalesce(final_avg > 35, false) AS epa_changed
FROM first_daily FULL JOIN daily USING (location_id, date)
