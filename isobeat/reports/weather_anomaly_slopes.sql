WITH anomalies AS (
    SELECT boundary_id, crime_type,
        coalesce(crime_count, 0) - avg(coalesce(crime_count, 0)) OVER same_month AS dy,
        w.average_temp - avg(w.average_temp) OVER same_month AS dx
    FROM (SELECT DISTINCT boundary_id, crime_type FROM monthly_series)
    JOIN dim_weather w USING (boundary_id)
    JOIN dim_date USING (date_id)
    LEFT JOIN monthly_series USING (boundary_id, crime_type, year, month)
    WHERE year > 2010
    WINDOW same_month AS (PARTITION BY boundary_id, crime_type, month)
),
slopes AS (
    SELECT boundary_id, crime_type, count(*) AS month_count,
        if(sum(dx * dx) >= 1e-9, sum(dx * dy) / sum(dx * dx), NULL) AS slope
    FROM anomalies
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1e-7, 0, slope) AS anomaly_slope FROM slopes
