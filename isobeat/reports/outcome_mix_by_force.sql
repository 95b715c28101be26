WITH counts AS (
    SELECT r.reported_by, t.crime_type, o.outcome, count(*) AS n
    FROM parsed_incidents i
    JOIN dim_reported_by r ON lower(r.reported_by) = lower(i.reported_by)
    JOIN dim_crime_type t ON lower(t.crime_type) = lower(i.crime_type)
    LEFT JOIN dim_outcome o ON lower(o.outcome) = lower(i.outcome)
    GROUP BY ALL
)
SELECT reported_by, crime_type, outcome, n AS incident_count,
    n / sum(n) OVER (PARTITION BY reported_by, crime_type) AS force_share,
    sum(n) OVER (PARTITION BY crime_type, outcome) / sum(n) OVER (PARTITION BY crime_type)
        AS national_share
FROM counts
