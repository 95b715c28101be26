WITH distances AS (
    SELECT flood_id, lower(crime_type) AS crime_type, received_at,
        2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(i.latitude - f.latitude) / 2), 2)
            + cos(radians(f.latitude)) * cos(radians(i.latitude))
            * pow(sin(radians(i.longitude - f.longitude) / 2), 2)
        )) AS d
    FROM flood_events f JOIN parsed_incidents i USING (year, month)
    WHERE f.has_point AND i.has_point
)
SELECT flood_id, crime_type, count(*) AS crime_count, min(d) AS nearest_m,
    min(received_at) AS first_received_at
FROM distances
WHERE d <= 5000
GROUP BY ALL
