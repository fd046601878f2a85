WITH RECURSIVE clipped AS (
    SELECT location_id, 0 AS rounds, count(*) AS total, list(pm25_avg) AS levels
    FROM served
    GROUP BY ALL
    UNION ALL
    SELECT location_id, rounds + 1, total, remaining
    FROM (
        SELECT *, [level FOR level IN levels IF abs(level - mean) <= 3 * sigma + 1e-6] AS remaining
        FROM (SELECT *, list_avg(levels) AS mean, list_stddev_pop(levels) AS sigma FROM clipped)
    )
    WHERE rounds < 10 AND len(remaining) < len(levels)
)
SELECT
    location_id, rounds, len(levels) AS kept, total - len(levels) AS removed,
    list_avg(levels) AS baseline, list_max(levels) AS kept_max
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY location_id)
