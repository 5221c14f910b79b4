WITH $message_readings
SELECT $reading_columns
FROM readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id, event_ts ORDER BY arrived_ts, _eh_partition, _eh_offset
)
