WITH raw_slopes AS (
    SELECT boundary_id, crime_type, measure, avg(crime_count) AS average_crime_per_month,
        CASE WHEN max(x) - min(x) >= 1e-6 AND (measure = 'average_temp' OR avg(x) != 0)
            THEN (avg(x * y) - avg(x) * avg(y)) / var_pop(x)
        END AS raw_slope
    FROM series_points
    GROUP BY boundary_id, crime_type, measure
),
slopes AS (SELECT *, if(abs(raw_slope) < 1e-7, 0, raw_slope) AS slope FROM raw_slopes)
SELECT boundary_id, crime_type,
    max(slope) FILTER (measure = 'average_temp') AS slope_temp,
    max(slope) FILTER (measure = 'air_frost_days') AS slope_frost,
    max(slope) FILTER (measure = 'hours_of_sun') AS slope_sun,
    max(slope) FILTER (measure = 'rainfall') AS slope_rain,
    average_crime_per_month, la_name, population, deprivation_rating
FROM slopes JOIN dim_boundary USING (boundary_id)
GROUP BY ALL
