SELECT
    coalesce(o.location_id, n.location_id) AS location_id,
    coalesce(o.window_start, n.window_start) AS window_start,
    if(coalesce(o.location_id, n.location_id) IS NULL, 'null_key', 'duplicate_key') AS violation,
    coalesce(o.samples, 0) AS stored_samples,
    coalesce(n.samples, 0) AS incoming_samples
FROM gold o
FULL JOIN topic_gold n
    ON o.location_id IS NOT DISTINCT FROM n.location_id AND o.window_start = n.window_start
WHERE violation = 'null_key' OR (o.samples > 0 AND n.samples > 0)
