SELECT
    sensor_id,
    count(*) FILTER (is_live) AS live_records,
    count(*) FILTER (NOT is_live) AS history_records,
    count(DISTINCT ts_ts) AS instants,
    count(DISTINCT ts_ts) FILTER (is_live) + count(DISTINCT ts_ts) FILTER (NOT is_live)
        - count(DISTINCT ts_ts) AS shared_instants,
    min(ts_ts) AS first_ts,
    max(ts_ts) AS last_ts
FROM (
    SELECT sensor_id, {instant:ts} AS ts_ts, true AS is_live FROM live_records
    UNION ALL
    SELECT sensor_id, ts_ts, false FROM history_records
)
WHERE sensor_id IS NOT NULL AND ts_ts IS NOT NULL
GROUP BY ALL
