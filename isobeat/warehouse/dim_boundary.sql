SELECT boundary_id, la_code, la_name, max(persons) AS population, max(rating) AS deprivation_rating
FROM clean_boundaries
JOIN area_population ON lower(la_name) = lower(trim(area_name, ' '))
LEFT JOIN income_ratings ON lower(la_code) = code
WHERE boundary_id NOT BETWEEN 327 AND 391
GROUP BY ALL
