WITH published AS (
    SELECT boundary_id, crime_type,
        unnest(['average_temp', 'air_frost_days', 'hours_of_sun', 'rainfall']) AS measure,
        unnest([slope_temp, slope_frost, slope_sun, slope_rain]) AS gradient
    FROM weather_gradients
),
compared AS (
    SELECT *, if(abs(gradient - slope) < 1e-7, 0, abs(gradient - slope)) AS bias
    FROM published JOIN weather_gradients_pairwise USING (boundary_id, crime_type, measure)
)
SELECT crime_type, measure, count(gradient) AS area_count,
    count(*) FILTER (bias > 0) AS biased_count,
    count(*) FILTER (gradient * slope < 0) AS reversed_count, avg(bias) AS mean_absolute_bias,
    avg(abs(slope)) AS mean_absolute_slope
FROM compared
GROUP BY ALL
