"""Jobs that build the warehouse: imports, the four pipeline stages, and the full rebuild."""
