WITH shaped AS (
    SELECT crime_id, list_sort(list(boundary_id)) AS by_shape
    FROM placed_incidents SEMI JOIN dim_boundary USING (boundary_id)
    GROUP BY ALL
),
coded AS (
    SELECT crime_id, list_sort(list(DISTINCT boundary_id)) AS by_code
    FROM coded_incidents
    GROUP BY ALL
),
verdicts AS (
    SELECT lower(reported_by) AS label, count(*) AS incident_count, CASE
        WHEN by_shape IS NULL AND by_code IS NULL THEN 'neither'
        WHEN by_code IS NULL THEN 'shape_only'
        WHEN by_shape IS NULL THEN 'code_only'
        WHEN by_shape = by_code THEN 'same'
        WHEN list_has_any(by_shape, by_code) THEN 'overlap'
        ELSE 'different'
    END AS verdict
    FROM parsed_incidents LEFT JOIN shaped USING (crime_id) LEFT JOIN coded USING (crime_id)
    GROUP BY ALL
)
SELECT reported_by, verdict, incident_count,
    incident_count / sum(incident_count) OVER (PARTITION BY label) AS share
FROM verdicts JOIN dim_reported_by ON lower(reported_by) IS NOT DISTINCT FROM label
