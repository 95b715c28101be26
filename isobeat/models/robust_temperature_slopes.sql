WITH medians AS (
    SELECT a.boundary_id, a.crime_type, count(b.average_temp) AS pair_count,
        median((a.normalized_crime_per_month - b.normalized_crime_per_month)
            / (a.average_temp - b.average_temp)) AS slope
    FROM monthly_series a
    LEFT JOIN monthly_series b ON b.boundary_id = a.boundary_id AND b.crime_type = a.crime_type
        AND a.average_temp - b.average_temp >= 1e-6
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-7, 0, slope) AS median_slope FROM medians
