SELECT * EXCLUDE (page_id, record_no) FROM live_records
