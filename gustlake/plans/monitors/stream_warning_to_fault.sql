WITH $message_readings,
faults AS (SELECT DISTINCT device_id, event_ts AS fault_ts FROM readings WHERE status = 'FAULT'),
warnings AS (SELECT DISTINCT device_id, event_ts FROM readings WHERE status = 'WARN')
SELECT device_id, fault_ts, count(*) AS warning_count, min(event_ts) AS first_warning_ts,
       max(event_ts) AS last_warning_ts
FROM faults JOIN warnings USING (device_id)
WHERE event_ts < fault_ts AND event_ts >= fault_ts - INTERVAL 30 MINUTE
GROUP BY device_id, fault_ts
