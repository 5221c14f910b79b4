$messages,
-- The messages that a load sets aside, each with its reason.
dead_letters AS (
    SELECT * FROM (
        SELECT msg_partition, msg_offset, enqueued_ts,
               CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_payload'
                    WHEN body IS NULL THEN 'not_utf8'
                    WHEN doc IS NULL THEN 'not_object'
                    WHEN EXISTS (
                        FROM payload_members m
                        WHERE m.msg_partition = p.msg_partition AND m.msg_offset = p.msg_offset
                          AND key IN ($measure_names) AND kind != 'null' AND number IS NULL
                    ) THEN 'misfit' END AS reason,
               coalesce(octet_length(msg_value), 0) AS payload_bytes, body AS payload_text
        FROM payloads p
    )
    WHERE reason IS NOT NULL
)
