-- The first copy of each reading in the message table.
readings AS (
    SELECT * FROM (SELECT *, $instant AS event_ts FROM hub_bronze)
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY device_id, event_ts
        ORDER BY _eh_enqueued_ts, _eh_partition, _eh_offset, _ingest_ts, $fields
    )
)
