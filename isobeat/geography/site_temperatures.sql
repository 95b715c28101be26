-- Each site's mean temperature in the calendar months in which it reported.
SELECT longitude AS x, latitude AS y, date_id, avg((max_temp + min_temp) / 2) AS average_temp
FROM parsed_readings SEMI JOIN dim_date USING (date_id)
WHERE has_point
GROUP BY ALL
