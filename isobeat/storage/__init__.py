"""Storage layer: Parquet tables, catalog registration and shared scratch space."""
