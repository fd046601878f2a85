WITH wanted AS (
    SELECT sensor_id, DATE '2024-09-01' + unnest(range(365))::INTEGER AS event_date
    FROM pm25_sensors
),
missing AS (
    SELECT
        *,
        event_date - (row_number() OVER (PARTITION BY sensor_id ORDER BY event_date))::INTEGER
            AS gap
    FROM wanted ANTI JOIN usable USING (sensor_id, event_date)
)
SELECT
    sensor_id,
    min(event_date) AS first_date,
    max(event_date) AS last_date,
    count(*)::INTEGER AS days
FROM missing
GROUP BY sensor_id, gap
