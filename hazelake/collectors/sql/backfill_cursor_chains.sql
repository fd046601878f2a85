WITH RECURSIVE linked AS MATERIALIZED (
    SELECT
        sensor_id, page_id, page_cursor, records,
        records > 0 AND coalesce(doc ->> '$.links.next', '') <> '' AS goes_on,
        nullif(regexp_extract(doc ->> '$.links.next', '[?&]cursor=([^&#]*)', 1), '') AS wanted
    FROM last_fetched_pages
),
visited AS (
    SELECT * FROM linked WHERE page_cursor IS NULL
    UNION
    SELECT n.*
    FROM visited v
    JOIN linked n ON n.sensor_id = v.sensor_id AND n.page_cursor IS NOT DISTINCT FROM v.wanted
    WHERE v.goes_on
),
chains AS (
    SELECT
        v.sensor_id,
        count(*) AS pages,
        sum(v.records) AS records,
        bool_or(NOT v.goes_on) AS ended,
        max(v.wanted) FILTER (v.goes_on AND n.page_id IS NULL) AS resume_cursor
    FROM visited v
    LEFT JOIN linked n ON n.sensor_id = v.sensor_id AND n.page_cursor IS NOT DISTINCT FROM v.wanted
    GROUP BY ALL
)
SELECT
    sensor_id,
    CASE
        WHEN ended THEN 'complete'
        WHEN pages IS NULL OR resume_cursor IS NOT NULL THEN 'broken'
        ELSE 'loop'
    END AS status,
    coalesce(pages, 0) AS pages,
    coalesce(records, 0)::BIGINT AS records,
    resume_cursor,
    coalesce(cursors, 0) - coalesce(pages, 0) AS unreached_pages
FROM (SELECT DISTINCT sensor_id FROM history_pages)
LEFT JOIN chains USING (sensor_id)
LEFT JOIN (SELECT sensor_id, count(*) AS cursors FROM linked GROUP BY ALL) USING (sensor_id)
