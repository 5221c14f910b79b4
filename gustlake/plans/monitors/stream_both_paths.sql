WITH $message_readings,
$record_members,
arrivals AS (
    SELECT device_id, $instant AS event_ts, file_name
    FROM (SELECT file_name, $typed_fields FROM members GROUP BY file_name, line_no)
    UNION ALL BY NAME SELECT device_id, event_ts, _eh_enqueued_ts FROM readings
)
SELECT device_id, event_ts, count(file_name) AS file_copies,
       count(_eh_enqueued_ts) AS message_copies, min(file_name) AS first_file,
       min(_eh_enqueued_ts) AS first_enqueued_ts
FROM arrivals WHERE device_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY device_id, event_ts
