WITH records AS (
    SELECT crime_ref, year, month, longitude, latitude, lower(reported_by) AS reported_by,
        lower(crime_type) AS crime_type
    FROM parsed_incidents
)
SELECT DISTINCT * FROM records WHERE crime_ref IS NOT NULL
UNION ALL
SELECT * FROM records WHERE crime_ref IS NULL
