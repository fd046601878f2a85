WITH steps AS (
    SELECT *, lag(lat) OVER in_time AS from_lat, lag(lon) OVER in_time AS from_lon
    FROM silver
    WHERE location_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY location_id ORDER BY ts_ts)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (from_lat IS NULL OR 2 * 6371 * asin(sqrt(least(1,
            sin(radians(lat - from_lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(from_lat)) * sin(radians(lon - from_lon) / 2) ^ 2
        ))) > 0.5) OVER (PARTITION BY location_id ORDER BY ts_ts) AS version_no
    FROM steps
)
SELECT
    location_id, version_no, arg_min(lat, ts_ts) AS lat, arg_min(lon, ts_ts) AS lon,
    min(ts_ts) AS valid_from,
    lead(min(ts_ts)) OVER (PARTITION BY location_id ORDER BY version_no) AS valid_to,
    count(*) AS readings
FROM numbered
GROUP BY location_id, version_no
