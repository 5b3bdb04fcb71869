"""Jobs that load, maintain and serve the curated table."""
