WITH means AS (
    SELECT boundary_id, date_id, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp,
        avg((max_temp + min_temp) / 2) AS average_temp, avg(air_frost_days) AS air_frost_days,
        avg(rainfall) AS rainfall, avg(hours_of_sun) AS hours_of_sun
    FROM area_stations
    JOIN parsed_readings USING (longitude, latitude)
    JOIN dim_date USING (date_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY boundary_id, date_id) AS weather_id, * FROM means
