WITH dated AS (
    SELECT flood_id, longitude, latitude, (year - 2011) * 12 + month AS date_id
    FROM flood_events
    WHERE has_point AND year IS NOT NULL AND month BETWEEN 1 AND 12
),
distances AS (
    SELECT flood_id, i.date_id - f.date_id AS shift,
        2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(i.latitude - f.latitude) / 2), 2)
            + cos(radians(f.latitude)) * cos(radians(i.latitude))
            * pow(sin(radians(i.longitude - f.longitude) / 2), 2)
        )) AS d,
        CASE WHEN d <= 1000 THEN 1000 WHEN d <= 5000 THEN 5000 WHEN d <= 10000 THEN 10000 END
            AS ring_m
    FROM dated f JOIN parsed_incidents i ON i.date_id - f.date_id IN (-12, -1, 0, 1)
    WHERE has_point
)
SELECT flood_id, ring_m, count(*) FILTER (shift = -1) AS count_before,
    count(*) FILTER (shift = 0) AS count_during, count(*) FILTER (shift = 1) AS count_after,
    count(*) FILTER (shift = -12) AS count_year_before
FROM (SELECT flood_id, unnest([1000, 5000, 10000]) AS ring_m FROM dated)
LEFT JOIN distances USING (flood_id, ring_m)
GROUP BY ALL
