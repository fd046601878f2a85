SELECT
    count(DISTINCT location_id) AS active_locations,
    (SELECT median(pm25_avg) FROM shown_last_24h) AS median_24h,
    (SELECT coalesce(sum(who_exceed_days), 0)::BIGINT FROM leaderboard) AS who_exceed_days,
    (SELECT coalesce(sum(epa_exceed_days), 0)::BIGINT FROM leaderboard) AS epa_exceed_days,
    max(ingested_at_ts) AS last_ingest
FROM silver
