$messages,
readings AS (
    SELECT *, timezone('UTC', _eh_enqueued_ts) AS arrived_ts
    FROM (SELECT *, $instant AS event_ts FROM messages)
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
)
