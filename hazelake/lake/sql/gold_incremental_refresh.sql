SELECT * FROM combined_gold
