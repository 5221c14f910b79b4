"""Plans for file ingestion: landing, schemas, loads and replays."""
