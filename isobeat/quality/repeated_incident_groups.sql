SELECT year, month, longitude, latitude, r.reported_by, t.crime_type, count(*) AS row_count,
    count(DISTINCT crime_ref) AS distinct_refs, count(*) - count(crime_ref) AS rows_without_ref
FROM parsed_incidents i
JOIN dim_reported_by r ON lower(r.reported_by) IS NOT DISTINCT FROM lower(i.reported_by)
JOIN dim_crime_type t ON lower(t.crime_type) IS NOT DISTINCT FROM lower(i.crime_type)
WHERE has_point
GROUP BY ALL
HAVING count(*) > 1
