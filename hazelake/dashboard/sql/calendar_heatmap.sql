SELECT
    *,
    (weekday_index * sum(location_days) OVER (PARTITION BY weekday))::BIGINT AS weekday_sort_key
FROM (
    SELECT
        (dayofweek(date) + 1)::INTEGER AS weekday_index,
        month(date - dayofweek(date)::INTEGER)::INTEGER AS month,
        dayname(date) AS weekday,
        count(*) AS location_days,
        avg(pm25_daily_avg) AS pm25_mean
    FROM shown_daily
    GROUP BY ALL
)
