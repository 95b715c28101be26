WITH counted AS (SELECT *, count(*) OVER (PARTITION BY crime_id) AS areas FROM placed_incidents)
SELECT boundary_id, count(DISTINCT (longitude, latitude)) AS shared_locations,
    count(*) AS shared_count, sum(1 - 1 / areas) AS surplus_count
FROM counted
WHERE areas > 1
GROUP BY ALL
