WITH $first_readings,
ordered AS (
    SELECT *, lag(status) OVER history AS previous, lead(event_ts) OVER history AS next_ts,
           count(*) FILTER (status != 'FAULT') OVER history AS episode
    FROM readings WHERE status IN ('OK', 'WARN', 'FAULT')
    WINDOW history AS (PARTITION BY device_id ORDER BY event_ts)
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS reading_count,
       first(previous ORDER BY event_ts) AS prior_status,
       last(next_ts ORDER BY event_ts) AS recovered_ts
FROM ordered WHERE status = 'FAULT' GROUP BY device_id, episode
