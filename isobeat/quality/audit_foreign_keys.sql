WITH children (child_table, parent_table, pointers) AS (
    SELECT 'fact_incident',
        unnest(['dim_outcome', 'dim_reported_by', 'dim_falls_within', 'dim_crime_type',
            'dim_weather', 'dim_boundary', 'dim_date']),
        unnest([list(outcome_id), list(reported_by_id), list(falls_within_id), list(crime_type_id),
            list(weather_id), list(boundary_id), list(date_id)])
    FROM wide_facts
    UNION ALL SELECT 'flood_events', 'dim_date', list(date_id) FROM flood_events
),
compared AS (
    SELECT child_table, parent_table, coalesce(pointers, []) AS held, ids
    FROM children JOIN dimension_keys ON parent_table = table_name
),
dangling AS (
    SELECT child_table, parent_table, count(id) AS n
    FROM (SELECT child_table, parent_table, unnest(held) AS id FROM compared)
    ANTI JOIN (SELECT parent_table, unnest(ids) AS id FROM compared) USING (parent_table, id)
    GROUP BY ALL
)
SELECT child_table, parent_table, len(held) AS child_rows,
    len(held) - list_count(held) AS null_key_rows, coalesce(n, 0) AS orphan_rows,
    len(ids) - len(list_intersect(ids, held)) AS unused_parent_rows
FROM compared LEFT JOIN dangling USING (child_table, parent_table)
