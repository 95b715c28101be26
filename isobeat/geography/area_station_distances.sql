WITH sites AS (
    SELECT DISTINCT longitude, latitude, cos(radians(latitude)) AS k
    FROM parsed_readings
    WHERE has_point
),
projected AS (
    SELECT *, least(1, greatest(0, coalesce(
        ((longitude - x1) * (x2 - x1) * k * k + (latitude - y1) * (y2 - y1))
        / nullif(pow((x2 - x1) * k, 2) + pow(y2 - y1, 2), 0), 0))) AS t,
        x1 + t * (x2 - x1) AS x, y1 + t * (y2 - y1) AS y
    FROM shape_edges, sites
),
closest AS (
    SELECT boundary_id, longitude, latitude,
        min(2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(y - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(y))
            * pow(sin(radians(x - longitude) / 2), 2)
        ))) AS metres
    FROM projected
    GROUP BY ALL
)
SELECT boundary_id, longitude, latitude, c.boundary_id IS NOT NULL AS is_inside,
    if(is_inside, 0, metres) AS distance_m
FROM closest LEFT JOIN covered_points c USING (boundary_id, longitude, latitude)
