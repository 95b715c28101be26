WITH bare AS (
    SELECT *, date_id - row_number() OVER (PARTITION BY boundary_id ORDER BY date_id) AS run
    FROM area_monthly_trends ANTI JOIN dim_weather USING (boundary_id, date_id)
)
SELECT boundary_id, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
    count(*) AS month_count, sum(crime_count)::BIGINT AS incident_count
FROM bare
GROUP BY boundary_id, run
