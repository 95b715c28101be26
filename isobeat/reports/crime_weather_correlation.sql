WITH measured AS (
    SELECT crime_type, year * 12 + month AS period, crime_count,
        unnest(['average_temp', 'air_frost_days', 'hours_of_sun', 'rainfall']) AS measure,
        unnest([average_temp, air_frost_days, hours_of_sun, rainfall]) AS x
    FROM monthly_exploration
),
pairs AS (
    SELECT m.crime_type, m.measure, lag_months, earlier.x,
        if(earlier.x IS NULL, NULL, m.crime_count) AS y
    FROM (SELECT *, unnest([0, 1]) AS lag_months FROM measured) m
    LEFT JOIN measured earlier ON earlier.crime_type = m.crime_type
        AND earlier.measure = m.measure AND earlier.period = m.period - lag_months
),
fitted AS (
    SELECT crime_type, measure, lag_months, count(x) AS month_count,
        CASE WHEN count(x) >= 3 AND max(x) - min(x) >= 1e-6 AND max(y) > min(y)
            THEN corr(y, x)
        END AS r
    FROM pairs
    GROUP BY ALL
)
SELECT crime_type, measure, lag_months, month_count, if(abs(r) < 1e-7, 0, r) AS correlation,
    shows_correlation
FROM fitted JOIN dim_crime_type USING (crime_type)
