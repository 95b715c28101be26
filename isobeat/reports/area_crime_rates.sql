WITH totals AS (
    SELECT b.boundary_id, y.year, count(crime_id) AS crime_count,
        coalesce(sum(severity), 0)::BIGINT AS severity_sum,
        count(*) FILTER (is_stealing = 1) AS stealing_count,
        if(population > 0, 1000 * count(crime_id) / population, NULL) AS rate_per_1000
    FROM dim_boundary b
    JOIN (SELECT DISTINCT year FROM dim_date) y ON true
    LEFT JOIN studied_incidents i ON i.boundary_id = b.boundary_id AND i.year = y.year
    LEFT JOIN dim_crime_type t ON lower(t.crime_type) = lower(i.crime_type)
    GROUP BY b.boundary_id, y.year, population
)
SELECT *, CASE WHEN rate_per_1000 IS NOT NULL
    THEN rank() OVER (PARTITION BY year ORDER BY rate_per_1000 DESC NULLS LAST)
END::INTEGER AS rate_rank
FROM totals
