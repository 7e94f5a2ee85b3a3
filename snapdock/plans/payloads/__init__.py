"""Jobs that query, validate and compare snapshots directly from their Arrow payloads."""
