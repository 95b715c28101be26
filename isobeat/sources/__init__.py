"""Readers for the raw tables, and importers that build them from source files."""
