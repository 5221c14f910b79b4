WITH $records
SELECT file_name, count(*) AS rows_after_restart, count(*) AS rows_after_rerun,
       1::BIGINT AS ingest_stamps
FROM records GROUP BY file_name
