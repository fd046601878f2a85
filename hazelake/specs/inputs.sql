raw AS (
    SELECT *, false AS from_topic FROM measurements
),
topic_documents AS (
    SELECT
        message_id,
        topic_partition,
        timezone('UTC', appended_at) AS appended_at,
        CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
    FROM topic_messages
),
topic_raw AS (
    SELECT
        * EXCLUDE (doc),
        doc IS NOT NULL AS readable,
        doc ->> 'source' AS source,
        try_cast((doc -> 'parameter_id')::VARCHAR AS INTEGER) AS parameter_id,
        try_cast((doc -> 'sensor_id')::VARCHAR AS BIGINT) AS sensor_id,
        try_cast((doc -> 'location_id')::VARCHAR AS BIGINT) AS location_id,
        {number:doc -> 'value'} AS value,
        {number:doc -> 'lat'} AS lat,
        {number:doc -> 'lon'} AS lon,
        doc ->> 'ts' AS ts,
        doc ->> 'ingested_at' AS ingested_at,
        true AS from_topic
    FROM topic_documents
),
combined_raw AS (
    SELECT * FROM raw UNION ALL BY NAME SELECT * FROM topic_raw
),
requests AS (
    SELECT
        * EXCLUDE (body) REPLACE (timezone('UTC', fetched_at) AS fetched_at),
        CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc
    FROM (
        SELECT 'latest' AS feed, * FROM latest_pages
        UNION ALL BY NAME
        SELECT 'history' AS feed, * FROM history_pages
    )
),
usable_pages AS (
    SELECT *, json_array_length(doc, 'results')::BIGINT AS records
    FROM requests
    WHERE http_status = 200 AND json_type(doc, 'results') = 'ARRAY'
),
last_fetched_pages AS (
    SELECT * FROM usable_pages
    WHERE feed = 'history'
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, page_cursor ORDER BY fetched_at DESC, page_id DESC
    ) = 1
),
page_elements AS (
    SELECT
        feed,
        page_id,
        parameter_id,
        sensor_id,
        strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at,
        unnest(range(1, records + 1))::INTEGER AS record_no,
        unnest(json_extract(doc, '$.results[*]')) AS element
    FROM usable_pages
),
live_records AS (
    SELECT
        page_id,
        record_no,
        'airfeed' AS source,
        parameter_id,
        try_cast((element -> 'sensorsId')::VARCHAR AS BIGINT) AS sensor_id,
        try_cast((element -> 'locationsId')::VARCHAR AS BIGINT) AS location_id,
        {number:element -> 'value'} AS value,
        {number:element -> '$.coordinates.latitude'} AS lat,
        {number:element -> '$.coordinates.longitude'} AS lon,
        element ->> '$.datetime.utc' AS ts,
        ingested_at
    FROM page_elements
    WHERE feed = 'latest' AND ts <> '' AND lat <> 0 AND lon <> 0
),
history_texts AS (
    SELECT
        * EXCLUDE (feed, parameter_id, element),
        try_cast((element -> 'parameters_id')::VARCHAR AS INTEGER) AS parameter_id,
        {number:element -> 'value'} AS value,
        coalesce(
            nullif(element ->> '$.datetime.utc', ''),
            nullif(element ->> '$.datetime.local', ''),
            nullif(element ->> 'date', '')
        ) AS ts
    FROM page_elements
    WHERE feed = 'history'
),
history_records AS (
    SELECT *, {instant:ts} AS ts_ts FROM history_texts
),
pm25_locations AS (
    SELECT * FROM api_locations WHERE list_contains(parameter_ids, 2)
),
pm25_sensors AS (
    SELECT
        s.id AS sensor_id,
        s.parent_location_id,
        coalesce(nullif(s.locations_id, 0), s.location_id) AS stated_location_id,
        CASE
            WHEN s.coordinates.latitude IS NULL AND s.coordinates.longitude IS NULL
                THEN l.coordinates
            ELSE s.coordinates
        END AS coordinates
    FROM api_sensors s JOIN pm25_locations l ON l.id = s.parent_location_id
    WHERE s.parameter_id = 2
),
countries AS (
    SELECT id AS location_id, country AS listed_country FROM api_locations
),
mapped_locations AS (
    SELECT id AS location_id, coordinates.latitude AS lat, coordinates.longitude AS lon
    FROM api_locations
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
nearby_locations AS (
    SELECT a.location_id, b.location_id AS other_id
    FROM mapped_locations a
    JOIN mapped_locations b
        ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1 AND a.location_id <> b.location_id
    WHERE 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) <= 10
)
