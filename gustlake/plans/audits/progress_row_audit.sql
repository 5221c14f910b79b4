WITH counts AS (
    SELECT source_kind, batch_ts, input_rows AS reported, 0 AS kept
    FROM (SELECT DISTINCT * FROM batch_progress) WHERE input_rows > 0
    UNION ALL SELECT 'messages', _ingest_ts, NULL, 1 FROM hub_bronze
    UNION ALL SELECT 'files', _ingest_ts, NULL, 1 FROM file_bronze
)
SELECT source_kind, batch_ts, sum(reported)::BIGINT AS reported_rows,
       sum(kept)::BIGINT AS stored_rows,
       CASE sign(stored_rows - reported_rows) WHEN 0 THEN 'match' WHEN -1 THEN 'short'
                                              WHEN 1 THEN 'excess' ELSE 'unreported' END AS verdict
FROM counts GROUP BY source_kind, batch_ts
