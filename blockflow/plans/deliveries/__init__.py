"""Jobs that ingest vendor deliveries and maintain tables of current records."""
