"""Data quality audits for gaps in the raw data and records dropped by the warehouse."""
