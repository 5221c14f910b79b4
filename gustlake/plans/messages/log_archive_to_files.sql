SELECT msg_partition, msg_offset, timezone('UTC', enqueued_ts)::DATE AS archive_day, topic,
       enqueued_ts, timestamp_type, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM hub_messages
