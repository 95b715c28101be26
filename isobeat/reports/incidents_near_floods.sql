SELECT flood_id, boundary_id, i.longitude, i.latitude, crime_type,
    2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(i.latitude - f.latitude) / 2), 2)
        + cos(radians(f.latitude)) * cos(radians(i.latitude))
        * pow(sin(radians(i.longitude - f.longitude) / 2), 2)
    )) AS distance_m
FROM (SELECT * FROM flood_events WHERE has_point) f JOIN wide_facts i USING (date_id)
WHERE distance_m <= 5000
