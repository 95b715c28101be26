SELECT feed, count(*) AS reading_count,
    count(*) FILTER (max_temp < min_temp) AS swapped_temperatures,
    count(*) FILTER (air_frost_days < 0 OR air_frost_days > 31) AS impossible_frost,
    count(*) FILTER (hours_of_sun < 0 OR hours_of_sun > 744) AS impossible_sun,
    count(*) FILTER (rainfall < 0) AS negative_rain,
    count(*) FILTER (date_id IS NULL) AS no_month,
    count(*) FILTER (NOT has_point) AS no_point
FROM parsed_readings
GROUP BY ALL
