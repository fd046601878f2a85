SELECT * FROM live_records
