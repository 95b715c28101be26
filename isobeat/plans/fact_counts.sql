SELECT boundary_id, date_id, crime_type, reported_by, falls_within, count(*) AS crime_count
FROM fact_incident
GROUP BY ALL
