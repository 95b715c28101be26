-- The exact distance from each fact to the closest of its area's sites.
SELECT year,
    min(2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(s.latitude - f.latitude) / 2), 2)
        + cos(radians(f.latitude)) * cos(radians(s.latitude))
        * pow(sin(radians(s.longitude - f.longitude) / 2), 2)
    ))) AS distance_m
FROM wide_facts f JOIN area_stations s USING (boundary_id)
GROUP BY year, crime_id, boundary_id
