SELECT table_name, 'cleanse' AS stage, rows_out AS row_count FROM cleanse_stage
UNION ALL SELECT table_name, 'dimension', row_count FROM dimension_stage
UNION ALL SELECT 'fact_incident', 'fact', count(*) FROM wide_facts
UNION ALL SELECT table_name, 'mart', row_count FROM publish_marts
