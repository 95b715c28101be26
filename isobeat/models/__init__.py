"""Statistical models fitted to incident counts that are pre-aggregated in Spark."""
