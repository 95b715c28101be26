WITH lines AS (
    SELECT boundary_id, crime_type, measure, count(x) AS month_count,
        max(y) FILTER (x IS NOT NULL) - min(y) FILTER (x IS NOT NULL) AS y_span,
        CASE WHEN max(x) - min(x) >= 1e-6 THEN [
            regr_slope(y, x), regr_intercept(y, x), if(y_span >= 1e-6, pow(corr(y, x), 2), NULL)
        ] END AS exact
    FROM series_points
    GROUP BY boundary_id, crime_type, measure
),
cleaned AS (SELECT *, [if(abs(v) < 1e-7, 0, v) FOR v IN exact] AS fit FROM lines)
SELECT boundary_id, crime_type, measure, month_count, fit[1] AS slope, fit[2] AS intercept,
    fit[3] AS r_squared
FROM cleaned
