SELECT
    feed, hour_start, outcome, count(*) AS requests,
    sum(if(outcome = 'ok', length, 0))::BIGINT AS records
FROM (
    SELECT
        feed,
        date_trunc('hour', fetched_at) AS hour_start,
        json_array_length(doc, 'results') AS length,
        CASE
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN http_status <> 200 THEN 'refused'
            WHEN doc IS NULL THEN 'broken'
            WHEN length > 0 THEN 'ok'
            ELSE 'empty'
        END AS outcome
    FROM requests
)
GROUP BY ALL
