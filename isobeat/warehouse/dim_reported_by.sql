SELECT (row_number() OVER (ORDER BY min(reported_by) NULLS FIRST))::INTEGER AS reported_by_id,
    min(reported_by) AS reported_by
FROM parsed_incidents
GROUP BY lower(reported_by)
