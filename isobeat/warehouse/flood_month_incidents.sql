SELECT latitude, longitude, crime_type FROM wide_facts WHERE year = 2014 AND month = 2
