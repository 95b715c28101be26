-- The monthly series with one row per weather factor, x, beside the normalised count, y.
SELECT boundary_id, crime_type, crime_count, normalized_crime_per_month AS y,
    unnest(['average_temp', 'air_frost_days', 'hours_of_sun', 'rainfall']) AS measure,
    unnest([average_temp, air_frost_days, hours_of_sun, rainfall]) AS x
FROM monthly_series
