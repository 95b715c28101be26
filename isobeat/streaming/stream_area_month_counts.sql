SELECT boundary_id, date_id, lower(crime_type) AS crime_type, count(*) AS crime_count,
    max(received_at) AS last_received_at
FROM studied_incidents
WHERE crime_type IS NOT NULL
GROUP BY ALL
