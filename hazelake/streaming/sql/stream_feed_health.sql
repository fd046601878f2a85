SELECT
    date_trunc('hour', appended_at) AS hour_start,
    topic_partition,
    count(*) AS messages,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND NOT is_usable) AS rejected,
    count(*) FILTER (is_usable) AS usable,
    count(*) FILTER (is_usable AND appended_at > ts_ts + INTERVAL 24 HOUR) AS late,
    max(ts_ts) FILTER (is_usable) AS newest_ts
FROM topic_bronze
GROUP BY ALL
