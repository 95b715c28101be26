"""Descriptive reports on crime by location, time, force, weather and flood."""
