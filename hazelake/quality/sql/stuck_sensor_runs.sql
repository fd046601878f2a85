WITH kept AS (
    SELECT * FROM usable
    WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, ts_ts ORDER BY ingested_at_ts DESC NULLS LAST, message_id DESC
    ) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ts)
            - row_number() OVER (PARTITION BY sensor_id, value ORDER BY ts_ts) AS island
    FROM kept
)
SELECT sensor_id, min(ts_ts) AS run_start, max(ts_ts) AS run_end, value, count(*) AS readings
FROM islands
GROUP BY sensor_id, value, island
HAVING readings >= 6
