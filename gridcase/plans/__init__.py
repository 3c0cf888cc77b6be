"""User-level jobs built from the operators: ingest, capacity, demand, catalog and checks."""
