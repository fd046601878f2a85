SELECT
    location_id,
    count(*) AS readings,
    quantile_cont(lag, 0.5) AS median_lag_s,
    quantile_cont(lag, 0.95) AS p95_lag_s,
    max(lag) AS max_lag_s,
    count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag > 86400) AS over_a_day
FROM (
    SELECT location_id, (epoch_us(min(ingested_at_ts)) - epoch_us(ts_ts)) / 1e6 AS lag
    FROM bronze
    WHERE location_id IS NOT NULL AND ts_ts IS NOT NULL AND ingested_at_ts IS NOT NULL
    GROUP BY location_id, ts_ts
)
GROUP BY ALL
