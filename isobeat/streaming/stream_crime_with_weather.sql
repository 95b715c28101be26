WITH crimes AS (
    SELECT boundary_id, date_id, count(*) AS incidents FROM studied_incidents GROUP BY ALL
),
reported AS (
    SELECT boundary_id, date_id, count(*) AS readings
    FROM area_stations
    JOIN parsed_readings USING (longitude, latitude)
    SEMI JOIN dim_date USING (date_id)
    SEMI JOIN dim_boundary USING (boundary_id)
    GROUP BY ALL
)
SELECT boundary_id, date_id, coalesce(incidents, 0) AS crime_count,
    coalesce(readings, 0) AS reading_count, average_temp, rainfall
FROM crimes
FULL JOIN reported USING (boundary_id, date_id)
LEFT JOIN dim_weather USING (boundary_id, date_id)
