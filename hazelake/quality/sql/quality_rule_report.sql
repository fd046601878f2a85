SELECT
    ingest_date, rule, count(*) AS checked, count(*) FILTER (fails) AS failed,
    failed / checked AS failure_rate
FROM (
    SELECT
        ingested_at_ts::DATE AS ingest_date,
        unnest([
            {rule: 'ts_invalid', fails: ts_ts IS NULL},
            {rule: 'ingested_at_invalid', fails: ingested_at_ts IS NULL},
            {rule: 'location_missing', fails: location_id IS NULL},
            {rule: 'sensor_missing', fails: sensor_id IS NULL},
            {rule: 'parameter_missing', fails: parameter_id IS NULL},
            {rule: 'value_missing', fails: value IS NULL},
            {rule: 'coordinates_missing', fails: lat IS NULL OR lon IS NULL},
            {rule: 'coordinates_zero', fails: lat = 0 OR lon = 0},
            {rule: 'value_out_of_range', fails: isnan(value) OR value < 0 OR value > 1000}
        ], recursive := true)
    FROM bronze
)
GROUP BY ingest_date, rule
