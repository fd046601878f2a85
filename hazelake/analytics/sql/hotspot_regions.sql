WITH RECURSIVE hot AS MATERIALIZED (
    SELECT * FROM daily SEMI JOIN mapped_locations USING (location_id) WHERE pm25_daily_avg > 15
),
links AS MATERIALIZED (
    SELECT date, location_id, other_id FROM hot JOIN nearby_locations USING (location_id)
),
reach AS (
    SELECT date, location_id, location_id AS source_id FROM hot
    UNION
    SELECT l.date, l.location_id, r.source_id
    FROM reach r JOIN links l ON l.date = r.date AND l.other_id = r.location_id
    WHERE r.source_id < l.location_id
)
SELECT
    date, location_id, region_id,
    count(*) OVER (PARTITION BY date, region_id) AS region_size,
    avg(pm25_daily_avg) OVER (PARTITION BY date, region_id) AS region_pm25
FROM (SELECT date, location_id, min(source_id) AS region_id FROM reach GROUP BY ALL)
JOIN hot USING (date, location_id)
