SELECT
    sensor_id,
    sum(len(sent))::BIGINT AS messages,
    count(*) AS slots,
    count(*) FILTER (len(sent) > 1) AS repeated_slots,
    count(*) FILTER (list_unique(sent) > 1) AS revised_slots,
    max(len(sent)) AS most_messages,
    max(abs(sent[-1] - sent[1])) AS largest_revision
FROM (
    SELECT sensor_id, list(value ORDER BY ingested_at_ts NULLS FIRST, message_id) AS sent
    FROM (SELECT DISTINCT * FROM usable WHERE sensor_id IS NOT NULL)
    GROUP BY sensor_id, ts_ts
)
GROUP BY ALL
