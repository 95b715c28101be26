-- Every fact with all that its keys point to.
SELECT i.crime_id, i.longitude, i.latitude, i.received_at, d.*, w.* EXCLUDE (date_id),
    r.*, f.*, t.*, o.*
FROM placed_incidents i
JOIN dim_boundary b ON b.boundary_id = i.boundary_id
JOIN dim_date d ON d.date_id = i.date_id
JOIN dim_weather w ON w.boundary_id = i.boundary_id AND w.date_id = i.date_id
JOIN dim_reported_by r ON lower(r.reported_by) = lower(i.reported_by)
JOIN dim_falls_within f ON lower(f.falls_within) = lower(i.falls_within)
JOIN dim_crime_type t ON lower(t.crime_type) = lower(i.crime_type)
LEFT JOIN dim_outcome o ON lower(o.outcome) = lower(i.outcome)
