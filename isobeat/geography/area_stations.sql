WITH sites AS (
    SELECT longitude, latitude, count(*) AS reading_count FROM parsed_readings GROUP BY ALL
)
SELECT d.*, reading_count
FROM area_station_distances d JOIN sites USING (longitude, latitude)
QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY boundary_id) + 0.001
