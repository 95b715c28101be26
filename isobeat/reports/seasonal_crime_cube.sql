SELECT year, season, crime_type, count(*) AS crime_count, count(DISTINCT boundary_id) AS area_count,
    avg(severity) AS mean_severity, avg(average_temp) AS average_temp
FROM wide_facts
GROUP BY CUBE (year, season, crime_type)
HAVING count(*) > 0
