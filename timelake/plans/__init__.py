"""Plans built from the operators: flat layouts, reports, ingest, merges."""
