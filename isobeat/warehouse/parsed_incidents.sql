-- Every raw incident with its clean columns, and the raw details that some jobs need.
WITH texts AS (
    SELECT *, row_number() OVER () AS crime_id, trim(crime_month, ' ') AS period
    FROM street_crimes
),
numbers AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+ *') THEN try_cast(t AS INTEGER) END
         FOR t IN [left(period, 4), substr(period, strpos(period, '-') + 1)]] AS year_month,
        [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
         FOR t IN [longitude, latitude]] AS lon_lat
    FROM texts
)
SELECT
    crime_id,
    year_month[1] AS year,
    year_month[2] AS month,
    trim(coalesce(n.reported_by, n.falls_within), ' ') AS reported_by,
    trim(coalesce(n.falls_within, n.reported_by), ' ') AS falls_within,
    lon_lat[1] AS longitude,
    lon_lat[2] AS latitude,
    coalesce(abs(lon_lat[1]) <= 180 AND abs(lon_lat[2]) <= 90, false) AS has_point,
    trim(lsoa_code, ' ') AS lsoa_code,
    CASE lower(trim(n.crime_type, ' '))
        WHEN 'violent crime' THEN 'Violence and sexual offences'
        WHEN 'bicycle theft' THEN 'Other theft'
        WHEN 'theft from the person' THEN 'Other theft'
        WHEN 'possession of weapons' THEN 'Public disorder and weapons'
        WHEN 'public order' THEN 'Public disorder and weapons'
        ELSE trim(n.crime_type, ' ')
    END AS crime_type,
    nullif(trim(last_outcome_category, ' '), '') AS outcome,
    CASE WHEN month BETWEEN 1 AND 12 THEN (year - 2011) * 12 + month END AS date_id,
    nullif(trim(crime_ref, ' '), '') AS crime_ref,
    lower(trim(n.crime_type, ' ')) AS raw_label,
    (n.reported_by IS NULL) != (n.falls_within IS NULL) AS one_force,
    received_at AT TIME ZONE 'UTC' AS received_at
FROM numbers n
