SELECT raw_label, lower(crime_type) AS recoded_label, min(date_id) AS first_date_id,
    max(date_id) AS last_date_id, count(DISTINCT date_id) AS month_count,
    count(*) AS incident_count,
    count(*) / sum(count(*)) OVER (PARTITION BY lower(crime_type)) AS share_of_recoded
FROM parsed_incidents SEMI JOIN dim_date USING (date_id)
GROUP BY raw_label, lower(crime_type)
