"""Plans for the message pipeline: ingestion, publishing and archiving."""
