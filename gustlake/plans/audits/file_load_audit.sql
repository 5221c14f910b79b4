WITH $records,
landed AS (
    SELECT file_name, count(body) AS landed_records
    FROM landing_files LEFT JOIN records USING (file_name) GROUP BY file_name
),
loaded AS (
    SELECT split_part(_source_file, '/', -1) AS file_name, count(*) AS row_count,
           count(DISTINCT _ingest_ts) AS loads
    FROM file_bronze GROUP BY 1
)
SELECT file_name, landed_records, coalesce(row_count, 0) AS loaded_rows,
       coalesce(loads, 0) AS load_count,
       CASE WHEN landed_records IS NULL THEN 'archived'
            WHEN landed_records = loaded_rows THEN 'complete'
            WHEN row_count IS NULL THEN 'not_loaded'
            WHEN landed_records > loaded_rows THEN 'short' ELSE 'excess' END AS verdict
FROM landed FULL JOIN loaded USING (file_name)
