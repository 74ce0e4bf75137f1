"""Jobs composed from the operators: ingest, clean, merge, sanitize, profile, scale, forecast."""
