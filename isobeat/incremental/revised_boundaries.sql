-- The raw boundaries with the last accepted revision of each area applied.
WITH latest AS (
    FROM parsed_features WHERE status != 'rejected'
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY line_no DESC) = 1
)
FROM la_boundaries ANTI JOIN latest USING (objectid)
UNION ALL
SELECT objectid, code, name, [[[{lon: v[1], lat: v[2]} FOR v IN r] FOR r IN p] FOR p IN polygons]
FROM latest WHERE status = 'ok'
