SELECT
    *,
    EXISTS (
        SELECT 1 FROM topic_usable t WHERE t.location_id = d.location_id AND t.event_date = d.date
    ) AS refreshed
FROM combined_daily d
