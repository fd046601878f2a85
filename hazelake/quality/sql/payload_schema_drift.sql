SELECT
    appended_at::DATE AS append_date,
    field,
    CASE coalesce(json_type(doc, '/' || field), 'unreadable')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(coalesce(json_type(doc, '/' || field), 'unreadable'))
    END AS json_type,
    coalesce(field IN (
        'source', 'parameter_id', 'sensor_id', 'location_id', 'value', 'lat', 'lon', 'ts',
        'ingested_at'
    ), false) AS declared,
    count(*) AS messages,
    min(message_id) AS first_message_id
FROM (
    SELECT *, unnest(coalesce(list_distinct(json_keys(doc)), [NULL])) AS field FROM topic_documents
)
GROUP BY ALL
