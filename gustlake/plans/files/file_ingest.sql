WITH $loaded_rows
SELECT * EXCLUDE (wave) FROM loaded
