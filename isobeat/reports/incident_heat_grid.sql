WITH placed AS (
    SELECT cells_per_degree, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
        floor(latitude * cells_per_degree)::BIGINT AS cell_y, longitude, latitude, t.crime_type
    FROM (SELECT *, unnest([4, 32, 256]) AS cells_per_degree FROM parsed_incidents) i
    LEFT JOIN dim_crime_type t ON lower(t.crime_type) = lower(i.crime_type)
    WHERE has_point
),
counted AS (
    SELECT *,
        count(crime_type) OVER (PARTITION BY cells_per_degree, cell_x, cell_y, crime_type) AS n
    FROM placed
)
SELECT cells_per_degree, cell_x, cell_y, count(*) AS crime_count,
    count(DISTINCT (longitude, latitude)) AS location_count,
    first(crime_type ORDER BY n DESC, crime_type) AS top_crime_type
FROM counted
GROUP BY ALL
