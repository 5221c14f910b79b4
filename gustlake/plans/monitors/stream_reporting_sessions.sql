WITH $message_readings,
gaps AS (
    SELECT *, event_ts > INTERVAL 30 MINUTE
        + lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS after_gap
    FROM readings
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device_id ORDER BY event_ts) AS stretch
    FROM gaps
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS reading_count,
       count(*) FILTER (status = 'FAULT') AS fault_count
FROM numbered GROUP BY device_id, stretch
