-- Every incident once per bridge row and area that its census code leads to.
SELECT i.*, boundary_id
FROM parsed_incidents i
JOIN lsoa_bridge l ON lower(nullif(trim(lsoacode, ' '), '')) = lower(lsoa_code)
JOIN dim_boundary b ON lower(nullif(trim(l.la_name, ' '), '')) = lower(b.la_name)
