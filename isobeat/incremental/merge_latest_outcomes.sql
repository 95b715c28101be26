SELECT crime_ref, first(outcome ORDER BY received_at DESC, outcome DESC NULLS LAST) AS outcome,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(*) AS row_count
FROM parsed_incidents
WHERE crime_ref IS NOT NULL
GROUP BY crime_ref
