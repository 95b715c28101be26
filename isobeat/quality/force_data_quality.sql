SELECT r.reported_by, year, count(*) AS incident_count,
    count(*) FILTER (crime_ref IS NULL) AS no_ref,
    count(*) FILTER (year IS NULL OR month IS NULL OR month NOT BETWEEN 1 AND 12) AS bad_month,
    count(*) FILTER (one_force) AS force_filled,
    count(*) FILTER (NOT has_point) AS no_point,
    count(*) FILTER (lsoa_code IS NULL OR lsoa_code = '') AS no_lsoa,
    count(*) FILTER (severity IS NULL) AS unscored_type,
    count(*) FILTER (outcome IS NULL) AS no_outcome
FROM parsed_incidents i
JOIN dim_reported_by r ON lower(r.reported_by) IS NOT DISTINCT FROM lower(i.reported_by)
JOIN dim_crime_type t ON lower(t.crime_type) IS NOT DISTINCT FROM lower(i.crime_type)
GROUP BY ALL
