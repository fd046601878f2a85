SELECT
    list_id,
    location_id,
    (row_number() OVER (PARTITION BY list_id ORDER BY {ranked:avg_pm25} DESC, location_id))
        ::INTEGER AS place,
    avg_pm25,
    who_exceed_days
FROM leaderboard JOIN (SELECT DISTINCT * FROM watchlists) USING (location_id)
WHERE avg_pm25 > 0
QUALIFY place <= 25
