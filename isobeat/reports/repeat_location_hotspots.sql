WITH points AS (
    SELECT boundary_id, longitude, latitude, count(*) AS crime_count,
        count(DISTINCT date_id) AS active_months
    FROM studied_incidents
    GROUP BY ALL
)
SELECT boundary_id, (row_number() OVER busiest)::INTEGER AS position, longitude, latitude,
    crime_count, active_months,
    sum(crime_count) OVER busiest / sum(crime_count) OVER (PARTITION BY boundary_id)
        AS cumulative_share
FROM points
WINDOW busiest AS (PARTITION BY boundary_id ORDER BY crime_count DESC, longitude, latitude)
QUALIFY position <= 5
