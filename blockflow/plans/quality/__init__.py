"""Data quality checks on the input feeds and impact analysis of the published rules."""
