"""Jobs that ingest table groups."""
