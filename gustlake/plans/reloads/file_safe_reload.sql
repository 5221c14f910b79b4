WITH $records,
staged AS (SELECT file_name, count(*) AS n FROM records GROUP BY 1),
earlier AS (SELECT split_part(_source_file, '/', -1) AS file_name, count(*) AS n FROM file_bronze GROUP BY 1)
SELECT file_name, coalesce(staged.n, 0) AS staged_rows, coalesce(earlier.n, 0) AS rows_before,
       if(earlier.n IS NULL, staged.n, 0) AS rows_inserted, coalesce(earlier.n, staged.n) AS rows_after
FROM staged FULL JOIN earlier USING (file_name)
