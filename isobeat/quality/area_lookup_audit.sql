WITH names AS (SELECT lower(trim(area_name, ' ')) AS name FROM area_population),
counted AS (
    SELECT boundary_id, la_name,
        (SELECT count(*) FROM names WHERE name = lower(b.la_name)) AS population_rows,
        (SELECT count(*) FROM income_ratings WHERE code = lower(b.la_code)) AS deprivation_rows,
        (SELECT count(*) FROM lsoa_bridge l WHERE lower(trim(l.la_name, ' ')) = lower(b.la_name))
            AS bridge_rows
    FROM clean_boundaries b
),
unclaimed AS (
    SELECT name FROM names ANTI JOIN clean_boundaries ON name = lower(la_name) WHERE name != ''
),
spelled AS (
    SELECT boundary_id, name, regexp_extract_all(lower(la_name), '(?s).') AS own,
        regexp_extract_all(name, '(?s).') AS other, list_distinct(own || other) AS alphabet
    FROM counted, unclaimed
    WHERE population_rows = 0 AND la_name IS NOT NULL
),
-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per letter.
suggestions AS (
    SELECT boundary_id, name AS suggested_name, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN own], ''), ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')
    )::INTEGER AS edit_distance
    FROM spelled
)
SELECT * FROM counted LEFT JOIN suggestions USING (boundary_id)
QUALIFY row_number() OVER (PARTITION BY boundary_id ORDER BY edit_distance, suggested_name) = 1
