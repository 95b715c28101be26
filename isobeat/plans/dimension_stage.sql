SELECT table_name, len(ids) AS row_count, len(list_distinct(ids)) AS distinct_keys,
    list_min(ids) AS min_key, list_max(ids) AS max_key
FROM dimension_keys
