WITH years AS (
    SELECT boundary_id, crime_type, year, sum(crime_count)::BIGINT AS year_count,
        avg(sum(crime_count)) OVER (PARTITION BY boundary_id, crime_type) AS mean_year
    FROM monthly_series
    GROUP BY boundary_id, crime_type, year
)
SELECT boundary_id, crime_type, year, month, crime_count, year_count,
    crime_count / year_count AS share_of_year, share_of_year * mean_year AS levelled_count
FROM monthly_series JOIN years USING (boundary_id, crime_type, year)
