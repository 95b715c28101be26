SELECT g.*, pop_density FROM weather_gradients g JOIN area_sizes USING (boundary_id)
