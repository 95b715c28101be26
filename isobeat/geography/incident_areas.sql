SELECT boundary_id, year, month, longitude, latitude, crime_type FROM placed_incidents
