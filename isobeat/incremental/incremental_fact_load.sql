WITH delivered AS (
    SELECT *, 2 + sign(year(received_at) - 2016)::INTEGER AS delivery FROM wide_facts
)
SELECT date_id, boundary_id, lower(crime_type) AS crime_type, count(*) AS crime_count,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM delivered
GROUP BY ALL
