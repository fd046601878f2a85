SELECT
    location_id,
    count(*) AS pm25_instants,
    count(*) FILTER (parameter_id <> 2) AS lost_to_other,
    count(*) FILTER (parameter_id IS NULL) AS lost_to_unknown,
    (lost_to_other + lost_to_unknown) / pm25_instants AS lost_share
FROM silver SEMI JOIN (SELECT * FROM usable WHERE parameter_id = 2) USING (location_id, ts_ts)
GROUP BY location_id
