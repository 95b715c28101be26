WITH sites AS (SELECT DISTINCT x, y FROM site_temperatures),
tied AS (
    SELECT a.x, a.y, b.x AS other_x, b.y AS other_y,
        2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(b.y - a.y) / 2), 2)
            + cos(radians(a.y)) * cos(radians(b.y))
            * pow(sin(radians(b.x - a.x) / 2), 2)
        )) AS distance_m
    FROM sites a LEFT JOIN sites b ON a.x != b.x OR a.y != b.y
    QUALIFY b.x IS NULL OR distance_m <= min(distance_m) OVER (PARTITION BY a.x, a.y) + 0.001
),
neighbours AS (
    SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY other_x, other_y) = 1
)
SELECT n.x AS longitude, n.y AS latitude, other_x AS neighbour_longitude,
    other_y AS neighbour_latitude, distance_m, count(other.date_id) AS shared_months,
    avg(other.average_temp - own.average_temp) AS temp_bias,
    avg(abs(other.average_temp - own.average_temp)) AS temp_error
FROM neighbours n
JOIN site_temperatures own ON own.x = n.x AND own.y = n.y
LEFT JOIN site_temperatures other
    ON other.x = other_x AND other.y = other_y AND other.date_id = own.date_id
GROUP BY ALL
