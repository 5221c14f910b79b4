WITH $messages,
heard AS (
    SELECT DISTINCT device_id, _eh_enqueued_ts AS last_heard_ts, max(_eh_enqueued_ts) OVER () AS clock
    FROM messages
)
SELECT device_id, last_heard_ts,
       lead(last_heard_ts) OVER (PARTITION BY device_id ORDER BY last_heard_ts) AS heard_again_ts,
       epoch_us(coalesce(heard_again_ts, clock)) - epoch_us(last_heard_ts) AS silent_us
FROM heard WHERE device_id IS NOT NULL
QUALIFY silent_us > 3600000000
