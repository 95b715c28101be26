-- Every line of the boundary revisions with its status and, if it is good, its nested positions.
WITH documents AS (
    SELECT line_no, if(json_valid(feature_text), feature_text, 'null')::JSON AS feature
    FROM boundary_revisions
),
members AS (
    SELECT line_no,
        CASE WHEN json_type(feature, '$.properties.objectid') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(feature ->> '$.properties.objectid' AS BIGINT)
        END AS objectid,
        trim(feature ->> '$.properties.lad17cd', ' ') AS code,
        trim(feature ->> '$.properties.lad17nm', ' ') AS name,
        coalesce(json_type(feature, '$.geometry'), 'NULL') = 'NULL' AS is_withdrawn,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
        END AS polygons
    FROM documents
)
SELECT *, CASE
    WHEN objectid IS NULL THEN 'rejected'
    WHEN is_withdrawn THEN 'withdrawn'
    WHEN list_bool_and([len(p) > 0 FOR p IN polygons])
        AND list_bool_and([len(r) >= 4 AND r[1] = r[-1] FOR r IN flatten(polygons)])
        AND list_bool_and([v[1] + v[2] IS NOT NULL FOR v IN flatten(flatten(polygons))]) THEN 'ok'
    ELSE 'rejected'
END AS status
FROM members
