SELECT 'clean_incidents' AS table_name, (SELECT count(*) FROM street_crimes) AS rows_in,
    count(*) AS rows_out, count(*) FILTER (NOT has_point) AS rows_unlocated
FROM clean_incidents
UNION ALL
SELECT 'clean_weather', (SELECT count(*) FROM station_readings),
    count(*), count(*) FILTER (NOT has_point)
FROM clean_weather
UNION ALL
SELECT 'clean_boundaries', (SELECT count(*) FROM la_boundaries),
    count(*), count(*) FILTER (vertex_count = 0)
FROM clean_boundaries
UNION ALL
SELECT 'flood_events', (SELECT count(*) FROM floods), count(*), count(*) FILTER (NOT has_point)
FROM flood_events
