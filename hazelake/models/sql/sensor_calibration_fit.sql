WITH hourly AS (
    SELECT location_id, sensor_id, date_trunc('hour', ts_ts) AS hour, avg(value) AS level
    FROM (
        SELECT * FROM usable
        WHERE parameter_id = 2 AND location_id IS NOT NULL AND sensor_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location_id, sensor_id, ts_ts
            ORDER BY ingested_at_ts DESC NULLS LAST, message_id DESC
        ) = 1
    )
    GROUP BY ALL
),
chosen AS (
    SELECT location_id, sensor_id
    FROM hourly
    GROUP BY location_id, sensor_id
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, sensor_id) = 1
)
SELECT
    x.location_id, x.sensor_id, y.sensor_id AS reference_sensor_id, count(*) AS hours,
    regr_slope(y.level, x.level) AS slope,
    regr_intercept(y.level, x.level) AS intercept,
    corr(y.level, x.level) ^ 2 AS r_squared
FROM hourly y
JOIN chosen USING (location_id, sensor_id)
JOIN hourly x ON x.location_id = y.location_id AND x.hour = y.hour AND x.sensor_id <> y.sensor_id
GROUP BY ALL
HAVING hours >= 10 AND max(x.level) - min(x.level) > 0.01 AND max(y.level) - min(y.level) > 0.01
