WITH $loaded_rows
SELECT * EXCLUDE (file_name, wave) FROM loaded
