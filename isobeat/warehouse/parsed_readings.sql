-- The usable readings, with their month's number and their arrival.
WITH numbers AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
         FOR t IN [tmax, tmin, af, rain, if(sun_column = 'f10', replace(f10, '$', ''), sun)]] AS v
    FROM station_readings JOIN station_feeds USING (feed)
    WHERE in_use AND yyyy > 2009
)
SELECT feed, coalesce(fixed_label, area) AS area, longitude, latitude,
    coalesce(abs(longitude) <= 180 AND abs(latitude) <= 90, false) AS has_point,
    yyyy AS year, mm AS month, v[1] AS max_temp, v[2] AS min_temp, v[3] AS air_frost_days,
    v[4] AS rainfall, v[5] AS hours_of_sun,
    CASE WHEN mm BETWEEN 1 AND 12 THEN (yyyy - 2011) * 12 + mm END AS date_id,
    received_at AT TIME ZONE 'UTC' AS received_at
FROM numbers
WHERE v[1] IS NOT NULL AND v[2] IS NOT NULL
