SELECT * FROM topic_gold
