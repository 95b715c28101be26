SELECT (row_number() OVER (ORDER BY min(outcome) NULLS FIRST))::INTEGER AS outcome_id,
    min(outcome) AS outcome
FROM parsed_incidents
GROUP BY lower(outcome)
