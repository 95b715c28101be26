-- The keys of each dimension, as one list.
SELECT 'dim_outcome' AS table_name, coalesce(list(outcome_id), []) AS ids FROM dim_outcome
UNION ALL SELECT 'dim_reported_by', coalesce(list(reported_by_id), []) FROM dim_reported_by
UNION ALL SELECT 'dim_falls_within', coalesce(list(falls_within_id), []) FROM dim_falls_within
UNION ALL SELECT 'dim_crime_type', coalesce(list(crime_type_id), []) FROM dim_crime_type
UNION ALL SELECT 'dim_weather', coalesce(list(weather_id), []) FROM dim_weather
UNION ALL SELECT 'dim_boundary', coalesce(list(boundary_id), []) FROM dim_boundary
UNION ALL SELECT 'dim_date', coalesce(list(date_id), []) FROM dim_date
