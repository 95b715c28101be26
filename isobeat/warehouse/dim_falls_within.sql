SELECT (row_number() OVER (ORDER BY min(falls_within) NULLS FIRST))::INTEGER AS falls_within_id,
    min(falls_within) AS falls_within
FROM parsed_incidents
GROUP BY lower(falls_within)
