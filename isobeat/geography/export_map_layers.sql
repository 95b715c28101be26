-- Numbers pass through their shortest text, so that a written half is rounded as a half.
SELECT 'area' AS layer, boundary_id,
    'MULTIPOLYGON(' || array_to_string(['(' || array_to_string(['(' || array_to_string(
        [v.lon::VARCHAR::DECIMAL(18, 6) || ' ' || v.lat::VARCHAR::DECIMAL(18, 6) FOR v IN ring], ','
    ) || ')' FOR ring IN polygon], ',') || ')' FOR polygon IN spatial_obj], ',') || ')' AS wkt,
    (SELECT count(*) FROM wide_facts f WHERE f.boundary_id = objectid) AS crime_count
FROM dim_boundary JOIN la_boundaries ON boundary_id = objectid
WHERE len(flatten(flatten(spatial_obj))) > 0
UNION ALL
SELECT 'point', boundary_id,
    'POINT(' || longitude::VARCHAR::DECIMAL(18, 6) || ' '
        || latitude::VARCHAR::DECIMAL(18, 6) || ')',
    count(*)
FROM wide_facts
GROUP BY ALL
