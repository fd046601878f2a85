SELECT
    *,
    row_number() OVER (ORDER BY who_exceed_days DESC, {ranked:avg_pm25} DESC, location_id) AS place
FROM leaderboard
