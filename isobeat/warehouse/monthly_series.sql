WITH months AS (
    SELECT boundary_id, crime_type, year, month, season, average_temp, air_frost_days,
        hours_of_sun, rainfall, count(*) AS crime_count
    FROM wide_facts
    WHERE year > 2010 AND lower(crime_type) != 'other crime'
    GROUP BY ALL
),
totalled AS (
    SELECT *, sum(crime_count) OVER (PARTITION BY boundary_id, crime_type, year) AS total
    FROM months
)
SELECT boundary_id, crime_type, year, month, season, crime_count,
    crime_count * total / avg(total) OVER (PARTITION BY boundary_id, crime_type)
        AS normalized_crime_per_month,
    average_temp, air_frost_days, hours_of_sun, rainfall, la_name, population, deprivation_rating
FROM totalled JOIN dim_boundary USING (boundary_id)
