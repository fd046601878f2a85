SELECT * EXCLUDE (topic_partition, appended_at, readable, from_topic, is_usable) FROM topic_bronze
