"""Multi-step jobs composed from the operators: ingest, maintenance, overview."""
