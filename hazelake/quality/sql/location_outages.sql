WITH instants AS (
    SELECT DISTINCT location_id, ts_ts FROM usable WHERE location_id IS NOT NULL
),
gaps AS (
    SELECT
        location_id,
        ts_ts AS last_seen,
        lead(ts_ts) OVER (PARTITION BY location_id ORDER BY ts_ts) AS resumed_at,
        max(ts_ts) OVER () AS newest
    FROM instants
)
SELECT
    location_id, last_seen, if(resumed_at IS NULL, 'ongoing', 'ended') AS status, resumed_at,
    (epoch_us(coalesce(resumed_at, newest)) - epoch_us(last_seen)) / 3.6e9 AS hours
FROM gaps
WHERE hours > 24
UNION ALL
SELECT id, NULL, 'never', NULL, NULL
FROM api_locations
WHERE id NOT IN (SELECT location_id FROM instants)
