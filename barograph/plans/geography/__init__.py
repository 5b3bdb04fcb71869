"""Spatial analysis of locations. Locations with out-of-range coordinates are excluded."""
