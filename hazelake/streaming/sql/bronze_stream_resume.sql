SELECT
    topic_partition,
    event_date,
    count(*) AS messages,
    count(*) FILTER (appended_at >= TIMESTAMP '2025-09-02 12:00:00') AS after_restart,
    min(message_id) AS first_message_id,
    max(message_id) AS last_message_id
FROM topic_bronze
WHERE appended_at >= TIMESTAMP '2025-09-01 06:00:00'
GROUP BY ALL
