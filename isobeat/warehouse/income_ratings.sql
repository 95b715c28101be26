-- The rows of the deprivation sheet by which areas are rated.
SELECT lower(trim(feature_code, ' ')) AS code,
    CASE WHEN isfinite(try_cast(measure_value AS DOUBLE)) AND regexp_full_match(
        measure_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
    ) THEN try_cast(measure_value AS DOUBLE) END AS rating
FROM area_deprivation
WHERE lower(trim(measurement, ' '))
        = 'proportion of lower-layer super output areas (lsoas) in most deprived 10% nationally'
    AND lower(trim(indices_of_deprivation, ' ')) = 'b. income deprivation domain'
