WITH fullest AS (
    SELECT _source_file, _ingest_ts,
           list_sort(list(json_array($fields, _rescued_data)::VARCHAR)) AS content
    FROM file_bronze
    GROUP BY _source_file, _ingest_ts
    QUALIFY 1 = row_number() OVER (PARTITION BY _source_file ORDER BY count(*) DESC, _ingest_ts)
),
chosen AS (
    FROM fullest
    QUALIFY 1 = row_number() OVER (
        PARTITION BY split_part(_source_file, '/', -1), content ORDER BY _ingest_ts, _source_file
    )
)
FROM file_bronze SEMI JOIN chosen USING (_source_file, _ingest_ts)
