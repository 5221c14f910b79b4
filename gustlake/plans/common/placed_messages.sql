-- Each partition's position, and whether a message is unread and whether it is stored.
positions AS (
    SELECT msg_partition, max(next_offset) FILTER (committed_ts IS NOT NULL) AS committed_offset
    FROM consumer_offsets GROUP BY msg_partition
),
placed AS (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS unread,
           EXISTS (
               FROM hub_bronze WHERE _eh_partition = m.msg_partition AND _eh_offset = m.msg_offset
           ) AS is_stored
    FROM hub_messages m LEFT JOIN positions USING (msg_partition)
)
