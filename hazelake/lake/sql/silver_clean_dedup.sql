SELECT * EXCLUDE (from_topic, is_usable, window_start) FROM silver
