"""Geospatial jobs: assigning incidents to areas, matching weather stations and building maps."""
