SELECT boundary_id, lsoa_code, year, month, crime_type, has_point FROM coded_incidents
