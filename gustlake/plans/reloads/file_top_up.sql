WITH $record_members,
numbered AS (
    SELECT file_name, line_no, '/landing/fleet/' || file_name AS _source_file,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS _record_no
    FROM records
),
absent AS (
    SELECT *, earlier_rows + count(*) OVER (PARTITION BY _source_file) AS rows_after
    FROM numbered
    JOIN (SELECT _source_file, count(*) AS earlier_rows FROM file_bronze_numbered GROUP BY ALL)
        USING (_source_file)
    ANTI JOIN file_bronze_numbered USING (_source_file, _record_no)
),
sorted_members AS (
    SELECT file_name, line_no, key, content, number,
           if(key IN ($measure_names), number IS NULL,
              key NOT IN ('device_id', 'event_time', 'status')) AS rescued
    FROM members
    UNION ALL SELECT file_name, line_no, '_raw', NULL, NULL, true FROM broken
)
SELECT file_name, _record_no, $typed_fields,
       string_agg(key, ',' ORDER BY key) FILTER (rescued) AS rescued_keys, rows_after
FROM absent LEFT JOIN sorted_members USING (file_name, line_no)
GROUP BY file_name, _record_no, rows_after
