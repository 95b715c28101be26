SELECT flood_id, place AS location, flood_month AS month, flood_year AS year, date_key AS date_id,
    longitude, latitude,
    coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS has_point
FROM floods
