SELECT crime_id, date_id, boundary_id, longitude, latitude, reported_by, falls_within, crime_type,
    outcome, average_temp
FROM wide_facts
