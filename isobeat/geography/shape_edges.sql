-- Every edge of every ring, in stored direction.
WITH polygons AS (
    SELECT objectid AS boundary_id, generate_subscripts(spatial_obj, 1) AS polygon_no,
        unnest(spatial_obj) AS polygon
    FROM la_boundaries
),
rings AS (
    SELECT boundary_id, polygon_no, generate_subscripts(polygon, 1) AS ring_no,
        unnest(polygon) AS ring
    FROM polygons
),
pairs AS (
    SELECT boundary_id, polygon_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM rings
)
SELECT boundary_id, polygon_no, ring_no, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
FROM pairs
