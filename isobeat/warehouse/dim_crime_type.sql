-- The score and the two flags of each crime type that is left after recoding.
WITH scores (label, severity, is_stealing, shows_correlation) AS (
    VALUES
        ('anti-social behaviour', 1, 0, 1),
        ('burglary', 5, 1, 0),
        ('criminal damage and arson', 6, 0, 0),
        ('drugs', 3, 0, 0),
        ('other crime', 4, 0, 0),
        ('other theft', 4, 1, 1),
        ('public disorder and weapons', 3, 0, 1),
        ('robbery', 6, 1, 0),
        ('shoplifting', 2, 1, 0),
        ('vehicle crime', 5, 0, 0),
        ('violence and sexual offences', 7, 0, 0)
),
members AS (SELECT min(crime_type) AS crime_type FROM parsed_incidents GROUP BY lower(crime_type))
SELECT (row_number() OVER (ORDER BY crime_type NULLS FIRST))::INTEGER AS crime_type_id,
    crime_type, severity, coalesce(is_stealing, 0) AS is_stealing,
    coalesce(shows_correlation, 0) AS shows_correlation
FROM members LEFT JOIN scores ON lower(crime_type) = label
