SELECT *, (sum(records) OVER (ORDER BY location_id))::BIGINT AS cumulative_records
FROM (
    SELECT
        l.id AS location_id,
        count(DISTINCT s.sensor_id) AS sensors,
        coalesce(sum(p.records), 0)::BIGINT AS records
    FROM pm25_locations l
    LEFT JOIN pm25_sensors s ON s.parent_location_id = l.id
    LEFT JOIN last_fetched_pages p ON p.sensor_id = s.sensor_id
    GROUP BY ALL
)
