"""Read-only plans that audit ingestion results."""
