WITH keyed (table_name, ids) AS (
    SELECT table_name, ids::VARCHAR[] FROM dimension_keys
    UNION ALL SELECT 'clean_incidents', list(crime_id::VARCHAR) FROM clean_incidents
    UNION ALL SELECT 'flood_events', list(flood_id::VARCHAR) FROM flood_events
    UNION ALL SELECT 'street_crimes', list(crime_ref) FROM street_crimes
    UNION ALL SELECT 'area_population', list(area_name) FROM area_population
    UNION ALL SELECT 'lsoa_bridge', list(lsoacode) FROM lsoa_bridge
    UNION ALL SELECT 'calendar_months', list(cal_year || '/' || cal_month) FROM calendar_months
    UNION ALL
    SELECT 'station_readings', list(nullif(trim(feed, ' '), '') || '/' || yyyy || '/' || mm)
    FROM station_readings
),
held AS (
    SELECT table_name, nullif(lower(trim(id, ' ')), '') AS value, count(*) AS n
    FROM (SELECT table_name, unnest(ids) AS id FROM keyed)
    GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing_key_rows,
    count(value) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (value IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM keyed LEFT JOIN held USING (table_name)
GROUP BY ALL
