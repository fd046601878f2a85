SELECT *, {category:pm25} AS category
FROM topic_positions
LEFT JOIN (
    SELECT location_id, arg_max(value, ts_ts) AS pm25, max(ts_ts) AS pm25_at
    FROM topic_silver
    WHERE parameter_id = 2
    GROUP BY ALL
) USING (location_id)
