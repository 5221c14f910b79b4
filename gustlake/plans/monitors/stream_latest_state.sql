WITH $message_readings
SELECT $reading_columns
FROM readings WHERE event_ts <= arrived_ts + INTERVAL 5 MINUTE
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_ts DESC, arrived_ts DESC, _eh_partition DESC, _eh_offset DESC
)
