WITH locations AS (
    SELECT longitude, latitude, date_id, count(*) AS incident_count
    FROM parsed_incidents SEMI JOIN dim_date USING (date_id)
    WHERE has_point
    GROUP BY ALL
),
tied AS (
    SELECT *,
        2 * 6371008.8 * asin(sqrt(
            pow(sin(radians(y - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(y))
            * pow(sin(radians(x - longitude) / 2), 2)
        )) AS distance_m
    FROM locations LEFT JOIN site_temperatures USING (date_id)
    QUALIFY x IS NULL
        OR distance_m <= min(distance_m) OVER (PARTITION BY longitude, latitude, date_id) + 0.001
)
SELECT longitude, latitude, date_id, incident_count, x AS station_longitude, y AS station_latitude,
    distance_m, average_temp
FROM tied
QUALIFY row_number() OVER (PARTITION BY longitude, latitude, date_id ORDER BY x, y) = 1
