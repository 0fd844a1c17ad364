"""Lookups for the largest metropolitan areas, and reports on intra- and inter-metro flows."""
