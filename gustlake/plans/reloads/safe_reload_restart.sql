WITH $messages
SELECT * EXCLUDE (_ingest_ts) FROM hub_bronze
UNION ALL
SELECT * FROM messages ANTI JOIN hub_bronze USING (_eh_partition, _eh_offset)
