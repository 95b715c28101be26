WITH lines AS (
    SELECT *, coalesce(
        regexp_full_match(line_text || ',', '(([^",]*|"([^"]|"")*"),){10}'), false
    ) AS is_good
    FROM crime_file_lines
    WHERE line_no != 1 AND NOT coalesce(starts_with(line_text, 'Crime ID,Month,'), false)
),
split AS (
    SELECT *, CASE WHEN is_good THEN [
        nullif(if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), t), '')
        FOR t IN regexp_extract_all(line_text || ',', '([^",]*|"(?:[^"]|"")*"),', 1)
    ] END AS f
    FROM lines
)
SELECT file_name, line_no, if(is_good, 'ok', 'rejected') AS status, f[1] AS crime_ref,
    f[2] AS crime_month, f[3] AS reported_by, f[4] AS falls_within, f[5] AS longitude,
    f[6] AS latitude, f[7] AS lsoa_code, f[8] AS crime_type, f[9] AS last_outcome_category,
    f[10] AS remarks
FROM split
