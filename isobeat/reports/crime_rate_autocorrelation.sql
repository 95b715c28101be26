WITH rates AS (
    SELECT boundary_id, year, rate_per_1000 AS rate,
        rate_per_1000 - avg(rate_per_1000) OVER (PARTITION BY year) AS z
    FROM area_crime_rates
    WHERE rate_per_1000 IS NOT NULL
),
pairs AS (
    SELECT a.year, count(*) AS n, sum(a.z * b.z) AS products
    FROM area_neighbours l
    JOIN rates a ON a.boundary_id = l.boundary_id
    JOIN rates b ON b.boundary_id = l.neighbour_id AND b.year = a.year
    GROUP BY ALL
)
SELECT year, count(*) AS area_count, coalesce(n, 0) AS pair_count,
    if(max(rate) > min(rate), count(*) / n * products / sum(z * z), NULL) AS morans_i
FROM rates LEFT JOIN pairs USING (year)
GROUP BY year, n, products
