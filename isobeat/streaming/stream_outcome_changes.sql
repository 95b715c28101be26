WITH arrivals AS (
    SELECT crime_ref, received_at AS changed_at, max(lower(outcome)) AS new_outcome
    FROM parsed_incidents
    WHERE crime_ref IS NOT NULL AND outcome IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(new_outcome) OVER (PARTITION BY crime_ref ORDER BY changed_at) AS old_outcome
    FROM arrivals
)
SELECT crime_ref,
    (row_number() OVER (PARTITION BY crime_ref ORDER BY changed_at))::INTEGER AS change_no,
    changed_at, old_outcome, new_outcome
FROM compared
WHERE old_outcome != new_outcome
