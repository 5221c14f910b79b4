SELECT *, count(*) OVER (PARTITION BY _eh_partition, _eh_offset) - 1 AS removed_copies
FROM hub_bronze
QUALIFY 1 = row_number() OVER (
    PARTITION BY _eh_partition, _eh_offset ORDER BY _ingest_ts, _eh_enqueued_ts, $fields
)
