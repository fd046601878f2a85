WITH remaining AS (
    SELECT * FROM usable
    WHERE sensor_id IS NULL OR sensor_id IN (SELECT id FROM api_sensors)
    QUALIFY row_number() OVER (
        PARTITION BY location_id, ts_ts ORDER BY ingested_at_ts DESC NULLS LAST, message_id DESC
    ) = 1
),
earlier AS (
    SELECT
        location_id, window_start, avg(value) AS old_pm25_avg, count(*) AS old_samples,
        list(message_id ORDER BY message_id) AS old_messages
    FROM silver
    WHERE parameter_id = 2
    GROUP BY ALL
),
later AS (
    SELECT
        location_id, window_start, avg(value) AS pm25_avg, count(*) AS samples,
        list(message_id ORDER BY message_id) AS messages
    FROM remaining
    WHERE parameter_id = 2
    GROUP BY ALL
)
SELECT
    coalesce(e.location_id, l.location_id) AS location_id,
    coalesce(e.window_start, l.window_start) AS window_start,
    CASE WHEN old_samples IS NULL THEN 'insert' WHEN samples IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    old_pm25_avg, old_samples, pm25_avg, samples
FROM earlier e
FULL JOIN later l
    ON e.location_id IS NOT DISTINCT FROM l.location_id AND e.window_start = l.window_start
WHERE old_messages IS DISTINCT FROM messages
