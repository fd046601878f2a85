WITH known AS (
    SELECT export_no, topic_usable.*
    FROM topic_usable
    JOIN (
        VALUES (1, TIMESTAMP '2025-09-02'), (2, TIMESTAMP '2025-09-03'), (3, TIMESTAMP 'infinity')
    ) AS exports (export_no, cut_off) ON appended_at < cut_off
    QUALIFY row_number() OVER (
        PARTITION BY export_no, location_id, ts_ts
        ORDER BY ingested_at_ts DESC NULLS LAST, message_id DESC
    ) = 1
),
in_lookback AS (
    SELECT export_no, location_id, window_start, avg(value) AS level
    FROM known
    WHERE parameter_id = 2
    GROUP BY export_no, location_id, window_start
    QUALIFY window_start >= max(window_start) OVER (PARTITION BY export_no) - INTERVAL 365 DAY
),
last_day AS (
    SELECT * FROM in_lookback
    WHERE level <= 500
    QUALIFY window_start >= max(window_start) OVER (PARTITION BY export_no) - INTERVAL 24 HOUR
)
SELECT export_no, location_id, lat, lon, ts_ts AS last_seen, pm25_avg
FROM known
LEFT JOIN (
    SELECT export_no, location_id, median(level) AS pm25_avg FROM last_day GROUP BY ALL
) USING (export_no, location_id)
WHERE location_id IS NOT NULL
QUALIFY ts_ts = max(ts_ts) OVER (PARTITION BY export_no, location_id)
