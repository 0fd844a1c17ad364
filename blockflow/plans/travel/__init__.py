"""Reports on visitor origins, destinations and travel distances."""
