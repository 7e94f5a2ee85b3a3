"""Jobs that use only the listing, schema and metadata documents."""
