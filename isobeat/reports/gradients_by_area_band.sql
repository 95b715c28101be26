WITH valued AS (
    SELECT *, unnest(['deprivation', 'density']) AS factor,
        unnest([deprivation_rating, pop_density]) AS value
    FROM gradients_with_density
),
areas AS (SELECT DISTINCT factor, boundary_id, value FROM valued WHERE value IS NOT NULL),
bands AS (
    SELECT factor, a.boundary_id,
        (1 + 5 * count(*) FILTER (b.value < a.value) // count(*))::INTEGER AS band
    FROM areas a JOIN areas b USING (factor)
    GROUP BY factor, a.boundary_id
)
SELECT factor, band, crime_type, count(*) AS area_count, avg(slope_temp) AS mean_slope,
    median(slope_temp) AS median_slope,
    100 * sum(slope_temp) / sum(average_crime_per_month) AS percent_per_degree
FROM valued LEFT JOIN bands USING (factor, boundary_id)
WHERE slope_temp IS NOT NULL
GROUP BY ALL
