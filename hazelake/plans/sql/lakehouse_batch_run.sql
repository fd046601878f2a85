SELECT
    event_date,
    bronze_rows,
    coalesce(silver_rows, 0) AS silver_rows,
    coalesce(gold_rows, 0) AS gold_rows,
    coalesce(gold_samples, 0)::BIGINT AS gold_samples
FROM (SELECT event_date, count(*) AS bronze_rows FROM bronze GROUP BY ALL)
LEFT JOIN (SELECT event_date, count(*) AS silver_rows FROM silver GROUP BY ALL) USING (event_date)
LEFT JOIN (
    SELECT event_date, count(*) AS gold_rows, sum(samples) AS gold_samples FROM gold GROUP BY ALL
) USING (event_date)
