WITH $messages
SELECT key AS field_name, kind AS json_kind,
       if(key IN ($measure_names), 'misfit', 'unknown') AS problem, count(*) AS message_count,
       min(enqueued_ts) AS first_seen_ts, max(enqueued_ts) AS last_seen_ts
FROM payload_members
WHERE kind != 'null' AND key NOT IN ('device_id', 'event_time', 'status')
  AND (number IS NULL OR key NOT IN ($measure_names))
GROUP BY key, kind
