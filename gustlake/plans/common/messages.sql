-- The log's payloads, their members (the last of a repeated key) and the parsed messages.
payloads AS (
    SELECT *, $json_object AS doc
    FROM (SELECT *, try(decode(msg_value)) AS body FROM hub_messages)
),
payload_members AS (
    SELECT msg_partition, msg_offset, enqueued_ts, $member
    FROM payloads, json_each(doc) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY msg_partition, msg_offset, e.key)
),
messages AS (
    SELECT $typed_fields,
           msg_partition AS _eh_partition, msg_offset AS _eh_offset, enqueued_ts AS _eh_enqueued_ts
    FROM hub_messages LEFT JOIN payload_members USING (msg_partition, msg_offset, enqueued_ts)
    GROUP BY msg_partition, msg_offset, enqueued_ts
)
