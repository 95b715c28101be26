SELECT feed, year, month, max_temp, min_temp, air_frost_days, rainfall, hours_of_sun, received_at
FROM parsed_readings
WHERE month BETWEEN 1 AND 12
QUALIFY row_number() OVER (
    PARTITION BY feed, year, month
    ORDER BY received_at DESC, max_temp DESC, min_temp DESC, air_frost_days DESC NULLS LAST,
        rainfall DESC NULLS LAST, hours_of_sun DESC NULLS LAST
) = 1
