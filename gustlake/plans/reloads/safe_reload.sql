WITH $reload_counts
SELECT *, rows_before + missing_rows AS rows_after FROM reload_counts
