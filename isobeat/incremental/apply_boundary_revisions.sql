WITH revisions AS (
    SELECT objectid AS boundary_id, status, polygons,
        if(lower(name) = 'vale of glamorgan', 'The Vale of Glamorgan', name) AS new_name
    FROM parsed_features
    WHERE status != 'rejected'
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY line_no DESC) = 1
),
parts AS (
    SELECT boundary_id, generate_subscripts(polygons, 1) AS part_no, unnest(polygons) AS part
    FROM revisions
    WHERE status = 'ok'
),
rings AS (
    SELECT boundary_id, part_no, generate_subscripts(part, 1) AS ring_no, unnest(part) AS ring
    FROM parts
),
edges AS (
    SELECT boundary_id, part_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
),
points AS (SELECT crime_id, longitude AS x, latitude AS y FROM parsed_incidents WHERE has_point),
by_ring AS (
    SELECT crime_id, boundary_id, part_no, ring_no,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS is_on,
        count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
            AS is_in
    FROM points JOIN edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY crime_id, boundary_id, part_no, ring_no
),
covered_after AS (
    SELECT DISTINCT crime_id, boundary_id
    FROM by_ring
    GROUP BY crime_id, boundary_id, part_no
    HAVING bool_or(is_on) OR max(ring_no) FILTER (is_in) = 1
    UNION ALL
    SELECT crime_id, boundary_id FROM placed_incidents ANTI JOIN revisions USING (boundary_id)
),
moves AS (
    SELECT boundary_id, b.crime_id IS NOT NULL AS was_in, a.crime_id IS NOT NULL AS is_in
    FROM placed_incidents b FULL JOIN covered_after a USING (crime_id, boundary_id)
),
areas AS (
    SELECT boundary_id, if(status = 'ok', new_name, la_name) AS la_name, CASE
        WHEN status IS NULL THEN 'kept'
        WHEN c.boundary_id IS NULL THEN if(status = 'ok', 'inserted', NULL)
        ELSE if(status = 'ok', 'updated', 'deleted')
    END AS action
    FROM clean_boundaries c FULL JOIN revisions USING (boundary_id)
)
SELECT boundary_id, action, la_name, count(*) FILTER (was_in) AS count_before,
    count(*) FILTER (is_in) AS count_after, count(*) FILTER (NOT was_in) AS gained,
    count(*) FILTER (NOT is_in) AS lost
FROM areas LEFT JOIN moves USING (boundary_id)
WHERE action IS NOT NULL
GROUP BY ALL
