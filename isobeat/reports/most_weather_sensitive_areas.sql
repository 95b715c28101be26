WITH candidates AS (
    SELECT crime_type, boundary_id, g.la_name, count(*) AS month_count,
        100 * slope_temp / average_crime_per_month AS percent_per_degree
    FROM weather_gradients g JOIN monthly_series USING (boundary_id, crime_type)
    WHERE slope_temp IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 12
)
SELECT crime_type, (row_number() OVER (
        PARTITION BY crime_type ORDER BY round(percent_per_degree, 6) DESC, boundary_id
    ))::INTEGER AS position,
    boundary_id, la_name, month_count, percent_per_degree
FROM candidates
QUALIFY position <= 10
