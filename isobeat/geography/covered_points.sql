-- Every position of an incident or a reading, with each shape that covers it.
WITH points AS (
    SELECT longitude AS x, latitude AS y FROM parsed_incidents WHERE has_point
    UNION
    SELECT longitude, latitude FROM parsed_readings WHERE has_point
),
by_ring AS (
    SELECT x, y, boundary_id, polygon_no, ring_no,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS is_on,
        count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
            AS is_in
    FROM points JOIN shape_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    GROUP BY x, y, boundary_id, polygon_no, ring_no
)
SELECT DISTINCT x AS longitude, y AS latitude, boundary_id
FROM by_ring
GROUP BY x, y, boundary_id, polygon_no
HAVING bool_or(is_on) OR (bool_or(is_in AND ring_no = 1) AND NOT bool_or(is_in AND ring_no > 1))
