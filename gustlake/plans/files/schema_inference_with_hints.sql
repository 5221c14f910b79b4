WITH $columns
SELECT * FROM wave_columns
