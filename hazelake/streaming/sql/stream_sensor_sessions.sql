WITH instants AS (
    SELECT
        sensor_id, ts_ts, count(*) AS sent,
        lag(ts_ts) OVER (PARTITION BY sensor_id ORDER BY ts_ts) + INTERVAL 90 MINUTE AS deadline
    FROM topic_bronze
    WHERE sensor_id IS NOT NULL AND ts_ts IS NOT NULL
    GROUP BY sensor_id, ts_ts
),
numbered AS (
    SELECT
        *, count(*) FILTER (ts_ts > deadline) OVER (PARTITION BY sensor_id ORDER BY ts_ts) AS gaps
    FROM instants
)
SELECT
    sensor_id, min(ts_ts) AS session_start, max(ts_ts) AS session_end, sum(sent)::BIGINT AS messages
FROM numbered
GROUP BY sensor_id, gaps
