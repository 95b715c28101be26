WITH coverage AS (
    SELECT crime_id, bool_and(p.boundary_id BETWEEN 327 AND 391) AS all_excluded,
        count(b.boundary_id) AS studied, count(w.weather_id) AS with_weather
    FROM placed_incidents p
    LEFT JOIN dim_boundary b ON b.boundary_id = p.boundary_id
    LEFT JOIN dim_weather w ON w.boundary_id = b.boundary_id AND w.date_id = p.date_id
    GROUP BY ALL
),
fates AS (
    SELECT reported_by AS label, with_weather, CASE
        WHEN d.date_id IS NULL THEN 'no_month'
        WHEN reported_by IS NULL THEN 'no_force'
        WHEN crime_type IS NULL THEN 'no_type'
        WHEN NOT has_point THEN 'no_point'
        WHEN all_excluded IS NULL THEN 'no_shape'
        WHEN all_excluded THEN 'excluded_area'
        WHEN studied = 0 THEN 'no_population'
        WHEN with_weather = 0 THEN 'no_weather'
        ELSE 'kept'
    END AS fate
    FROM parsed_incidents LEFT JOIN coverage USING (crime_id) LEFT JOIN dim_date d USING (date_id)
)
SELECT reported_by, fate, count(*) AS incident_count,
    sum(if(fate = 'kept', with_weather, 0))::BIGINT AS fact_rows
FROM fates JOIN dim_reported_by ON lower(reported_by) IS NOT DISTINCT FROM lower(label)
GROUP BY ALL
