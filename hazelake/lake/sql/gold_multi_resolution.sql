SELECT
    window_minutes,
    location_id,
    start AS window_start,
    start + to_minutes(window_minutes) AS window_end,
    avg(value) AS pm25_avg,
    count(*) AS samples
FROM (
    SELECT *, time_bucket(to_minutes(window_minutes), ts_ts) AS start
    FROM (SELECT *, unnest([5, 60, 1440]) AS window_minutes FROM silver WHERE parameter_id = 2)
)
GROUP BY ALL
