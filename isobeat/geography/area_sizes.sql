-- Each edge's strip is integrated by Simpson's rule on an equal-area cylinder.
WITH heights AS (
    SELECT *, 0.00669437999014::DOUBLE AS e2,
        [sin(radians(y)) FOR y IN [y1, (y1 + y2) / 2, y2]] AS sines
    FROM shape_edges
),
strips AS (
    SELECT *,
        [(1 - e2) * (s / (1 - e2 * s * s) + atanh(sqrt(e2) * s) / sqrt(e2)) FOR s IN sines] AS q
    FROM heights
),
rings AS (
    SELECT boundary_id, ring_no,
        abs(sum(radians(x2 - x1) * (q[1] + 4 * q[2] + q[3]) / 6)) * pow(6378.137, 2) / 2 AS km2
    FROM strips
    GROUP BY boundary_id, polygon_no, ring_no
),
sizes AS (SELECT boundary_id, sum(if(ring_no = 1, km2, -km2)) AS km2 FROM rings GROUP BY ALL),
corners AS (
    SELECT objectid AS boundary_id, [v.lon FOR v IN flatten(flatten(spatial_obj))] AS lons,
        [v.lat FOR v IN flatten(flatten(spatial_obj))] AS lats
    FROM la_boundaries
)
SELECT boundary_id, coalesce(km2, 0) AS area_km2, list_min(lons) AS min_lon,
    list_min(lats) AS min_lat, list_max(lons) AS max_lon, list_max(lats) AS max_lat,
    population / nullif(km2, 0) AS pop_density
FROM corners LEFT JOIN sizes USING (boundary_id) LEFT JOIN dim_boundary USING (boundary_id)
