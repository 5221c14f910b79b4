WITH by_message AS (SELECT DISTINCT device_id, $instant AS event_ts, true AS sent FROM hub_bronze),
by_file AS (SELECT DISTINCT device_id, $instant AS event_ts, true AS filed FROM file_bronze)
SELECT device_id, event_ts::DATE AS event_day, count(*) FILTER (sent AND filed) AS in_both,
       count(*) FILTER (filed IS NULL) AS messages_only,
       count(*) FILTER (sent IS NULL) AS files_only
FROM by_message FULL JOIN by_file USING (device_id, event_ts)
WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1, 2
