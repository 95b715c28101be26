SELECT * FROM parsed_incidents JOIN covered_points USING (longitude, latitude)
