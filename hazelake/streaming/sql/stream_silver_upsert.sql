SELECT
    location_id, ts_ts, message_id, sensor_id, parameter_id, value, lat, lon, ingested_at_ts,
    event_date
FROM topic_silver
