"""Network analysis of flows between block groups."""
