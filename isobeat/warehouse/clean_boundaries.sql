SELECT objectid AS boundary_id, trim(lad17cd, ' ') AS la_code,
    if(lower(trim(lad17nm, ' ')) = 'vale of glamorgan', 'The Vale of Glamorgan', trim(lad17nm, ' '))
        AS la_name,
    coalesce(len(spatial_obj), 0)::INTEGER AS polygon_count,
    coalesce(len(flatten(spatial_obj)), 0)::INTEGER AS ring_count,
    coalesce(len(flatten(flatten(spatial_obj))), 0)::INTEGER AS vertex_count
FROM la_boundaries
