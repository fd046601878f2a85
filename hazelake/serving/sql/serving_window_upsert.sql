WITH earlier AS (
    SELECT
        location_id, window_start, avg(value) AS old_pm25_avg, count(*) AS old_samples,
        list((from_topic, message_id) ORDER BY ts_ts) AS old_messages
    FROM silver
    WHERE parameter_id = 2 AND location_id IS NOT NULL
    GROUP BY ALL
),
later AS (
    SELECT
        location_id, window_start, avg(value) AS pm25_avg, count(*) AS samples,
        list((from_topic, message_id) ORDER BY ts_ts) AS messages
    FROM combined_silver
    WHERE parameter_id = 2 AND location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    location_id,
    window_start,
    CASE WHEN old_samples IS NULL THEN 'insert' WHEN samples IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    old_pm25_avg, old_samples, pm25_avg, samples
FROM earlier FULL JOIN later USING (location_id, window_start)
WHERE old_messages IS DISTINCT FROM messages
