SELECT line_no, status,
    if(status != 'rejected', objectid, NULL) AS boundary_id,
    if(status != 'rejected', code, NULL) AS la_code,
    if(status != 'rejected', name, NULL) AS la_name,
    if(status = 'ok', len(polygons), NULL)::INTEGER AS polygon_count,
    if(status = 'ok', len(flatten(polygons)), NULL)::INTEGER AS ring_count,
    if(status = 'ok', len(flatten(flatten(polygons))), NULL)::INTEGER AS vertex_count
FROM parsed_features
