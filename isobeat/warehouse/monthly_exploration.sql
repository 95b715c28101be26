SELECT year, month, crime_type, count(*) AS crime_count, avg(average_temp) AS average_temp,
    avg(air_frost_days) AS air_frost_days, avg(hours_of_sun) AS hours_of_sun,
    avg(rainfall) AS rainfall
FROM wide_facts
GROUP BY ALL
