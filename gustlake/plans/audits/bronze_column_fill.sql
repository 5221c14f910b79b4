WITH counts AS (
    SELECT 'hub_bronze' AS table_name, timezone('UTC', _ingest_ts)::DATE AS load_day,
           count(*) AS row_count, count(COLUMNS('^[a-z]'))
    FROM hub_bronze GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT 'file_bronze' AS table_name, timezone('UTC', _ingest_ts)::DATE AS load_day,
           count(*) AS row_count, count(COLUMNS('^[a-z]|^_rescued_data'))
    FROM file_bronze GROUP BY 1, 2
)
SELECT table_name, load_day, column_name, row_count, filled_rows,
       filled_rows / row_count AS filled_share
FROM counts UNPIVOT (filled_rows FOR column_name IN ($fields, _rescued_data))
