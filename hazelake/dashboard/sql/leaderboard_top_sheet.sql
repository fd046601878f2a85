SELECT
    unnest(['WHO', 'EPA']) AS threshold, location_id, avg_pm25,
    unnest([who_exceed_days, epa_exceed_days]) AS exceed_days, sheet_row
FROM (
    SELECT *, (row_number() OVER (ORDER BY location_id DESC))::INTEGER AS sheet_row
    FROM (
        SELECT * FROM leaderboard WHERE avg_pm25 > 0
        ORDER BY {ranked:avg_pm25} DESC, location_id
        LIMIT 25
    )
)
