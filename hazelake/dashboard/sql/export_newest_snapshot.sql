SELECT *, (row_number() OVER (ORDER BY window_start, location_id NULLS FIRST))::INTEGER AS row_no
FROM (SELECT * FROM gold ORDER BY window_start DESC, location_id DESC NULLS LAST LIMIT 5000)
