WITH $records,
contents AS (SELECT file_name, list(body ORDER BY body) AS bodies FROM records GROUP BY file_name)
SELECT file_name, min(file_name) OVER alike AS first_file, len(bodies) AS record_count,
       count(*) OVER alike AS equal_files
FROM contents WINDOW alike AS (PARTITION BY bodies)
QUALIFY file_name != first_file
