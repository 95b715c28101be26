SELECT * EXCLUDE (date_id, received_at) FROM parsed_readings
