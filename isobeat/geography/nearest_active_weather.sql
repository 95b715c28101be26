WITH chosen AS (
    SELECT boundary_id, distance_m, r.*
    FROM area_station_distances
    JOIN parsed_readings r USING (longitude, latitude)
    SEMI JOIN dim_date USING (date_id)
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY boundary_id, date_id) + 0.001
)
SELECT boundary_id, date_id, count(DISTINCT (longitude, latitude)) AS site_count,
    min(distance_m) AS distance_m, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp,
    avg((max_temp + min_temp) / 2) AS average_temp, avg(air_frost_days) AS air_frost_days,
    avg(rainfall) AS rainfall, avg(hours_of_sun) AS hours_of_sun
FROM chosen
GROUP BY ALL
