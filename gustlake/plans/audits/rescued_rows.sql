SELECT * EXCLUDE (body, doc, rescued_in_file, rows_in_file),
       list_aggregate(list_sort(list_distinct(json_keys(doc))), 'string_agg', ',') AS rescued_keys,
       rescued_in_file, rows_in_file
FROM (
    SELECT *, $json_object AS doc,
           count(body) OVER (PARTITION BY _source_file) AS rescued_in_file,
           count(*) OVER (PARTITION BY _source_file) AS rows_in_file
    FROM (SELECT *, _rescued_data AS body FROM file_bronze)
)
WHERE body IS NOT NULL
