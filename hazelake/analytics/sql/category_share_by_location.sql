SELECT *, windows / sum(windows) OVER (PARTITION BY location_id, month) AS share
FROM (
    SELECT
        location_id,
        date_trunc('month', event_date)::DATE AS month,
        {category:pm25_avg} AS category,
        count(*) AS windows
    FROM shown
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
