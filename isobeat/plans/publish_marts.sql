SELECT 'monthly_exploration' AS table_name, 'view' AS kind, count(*) AS row_count,
    count(DISTINCT crime_type) AS crime_types
FROM monthly_exploration
UNION ALL
SELECT 'monthly_series', 'table', count(*), count(DISTINCT crime_type) FROM monthly_series
UNION ALL
SELECT 'weather_gradients', 'table', count(*), count(DISTINCT crime_type) FROM weather_gradients
UNION ALL
SELECT 'gradients_with_density', 'table', count(*), count(DISTINCT crime_type)
FROM gradients_with_density
UNION ALL
SELECT 'flood_month_incidents', 'table', count(*), count(DISTINCT crime_type)
FROM flood_month_incidents
