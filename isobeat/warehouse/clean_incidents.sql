SELECT crime_id, year, month, reported_by, falls_within, longitude, latitude, has_point,
    lsoa_code, crime_type, outcome
FROM parsed_incidents
