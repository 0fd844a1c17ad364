"""Spatial analysis of places: counts per block group, accessibility and clustering."""
