"""Structured Streaming jobs that incrementally process new files in the raw tables.

Each job reads the data that has arrived since its last run with the same output folder, updates a
table under ``stream``, and returns that table. Incidents arrive up to sixteen months late and must
still be counted, so no job uses a watermark. Spark's state store is used only for bounded keys,
such as areas and months; state that grows with the number of incidents is persisted in tables.
"""
