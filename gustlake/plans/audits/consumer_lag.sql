WITH $placed_messages
SELECT msg_partition, positions.committed_offset, count(msg_offset) AS retained_messages,
       min(msg_offset) AS oldest_offset, max(msg_offset) AS newest_offset,
       count(*) FILTER (unread) AS unread_messages,
       coalesce(sum(octet_length(msg_value)) FILTER (unread), 0)::BIGINT AS unread_bytes,
       min(enqueued_ts) FILTER (unread) AS oldest_unread_ts,
       count(msg_offset) / (SELECT greatest(count(*), 1) FROM hub_messages) AS log_share
FROM placed FULL JOIN positions USING (msg_partition)
GROUP BY msg_partition, positions.committed_offset
