SELECT
    *,
    (pm25_daily_avg > 35)::INTEGER AS exceed_epa_35,
    (pm25_daily_avg > 15)::INTEGER AS exceed_who_15
FROM shown_daily
