SELECT count(*) AS staged_rows, count(is_stored) AS present_rows,
       count(*) - count(is_stored) AS missing_rows
FROM turbine_outbox
LEFT JOIN (SELECT DISTINCT device_id, event_time, true AS is_stored FROM hub_bronze)
    USING (device_id, event_time)
