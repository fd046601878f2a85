SELECT 'ts_15min' AS asset, count(*) AS records, count(DISTINCT location_id) AS locations
FROM best_covered
UNION ALL SELECT 'daily', count(*), count(DISTINCT location_id) FROM shown_daily
UNION ALL SELECT 'latest_map', count(*), count(DISTINCT location_id) FROM positions
UNION ALL SELECT 'exceedance_30d', count(*), count(DISTINCT location_id) FROM leaderboard
