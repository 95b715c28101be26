WITH edges AS (
    SELECT DISTINCT boundary_id, least([x1, y1], [x2, y2]) AS a, greatest([x1, y1], [x2, y2]) AS b
    FROM shape_edges
    WHERE x1 != x2 OR y1 != y2
)
SELECT own.boundary_id, other.boundary_id AS neighbour_id, count(*) AS shared_edges,
    sum(2 * 6371008.8 * asin(sqrt(
        pow(sin(radians(b[2] - a[2]) / 2), 2)
        + cos(radians(a[2])) * cos(radians(b[2]))
        * pow(sin(radians(b[1] - a[1]) / 2), 2)
    ))) AS border_m
FROM edges own JOIN edges other USING (a, b)
WHERE own.boundary_id != other.boundary_id
GROUP BY ALL
