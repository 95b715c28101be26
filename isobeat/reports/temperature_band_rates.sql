WITH months AS (
    SELECT weather_id, population, (floor(round(average_temp, 6) / 2) * 2)::INTEGER AS band_start,
        unnest((SELECT list(DISTINCT crime_type) FROM wide_facts)) AS crime_type
    FROM dim_weather JOIN dim_boundary USING (boundary_id)
    WHERE population > 0
),
counts AS (SELECT weather_id, crime_type, count(*) AS n FROM wide_facts GROUP BY ALL)
SELECT band_start, crime_type, count(*) AS area_months, sum(population)::BIGINT AS person_months,
    coalesce(sum(n), 0)::BIGINT AS crime_count,
    100000 * crime_count / person_months AS rate_per_100k
FROM months LEFT JOIN counts USING (weather_id, crime_type)
GROUP BY band_start, crime_type
