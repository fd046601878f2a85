SELECT
    location_id, sensor_id, parameter_id, ts_ts, message_id, value, lat, lon, ingested_at_ts,
    count(DISTINCT message_id) OVER reading AS versions
FROM usable
WINDOW reading AS (PARTITION BY location_id, sensor_id, parameter_id, ts_ts)
QUALIFY row_number() OVER (reading ORDER BY ingested_at_ts DESC NULLS LAST, message_id DESC) = 1
