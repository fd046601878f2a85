SELECT n.*, o.last_seen AS previous_last_seen
FROM combined_latest n LEFT JOIN latest o USING (location_id)
