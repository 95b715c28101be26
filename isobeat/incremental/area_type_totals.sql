-- What a refresh reports about one edition.
SELECT boundary_id, lower(crime_type) AS crime_type, count(*) AS crime_count,
    count(DISTINCT reported_by) AS force_count, avg(average_temp) AS average_temp, slope_temp
FROM fact_incident LEFT JOIN weather_gradients USING (boundary_id, crime_type)
GROUP BY ALL
