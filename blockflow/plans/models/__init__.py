"""Statistical models of flows and places."""
