WITH $message_readings
SELECT device_id,
       time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(earlier) AS window_start,
       count(*) AS reading_count, count(*) FILTER (status = 'FAULT') AS fault_count,
       fault_count / reading_count AS fault_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM readings)
GROUP BY 1, 2 HAVING reading_count >= 3 AND 2 * fault_count >= reading_count
