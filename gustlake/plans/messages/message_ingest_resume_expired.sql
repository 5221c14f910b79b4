WITH $placed_messages
SELECT msg_partition AS _eh_partition, committed_offset,
       min(msg_offset) FILTER (unread) AS start_offset,
       greatest(min(msg_offset) - committed_offset, 0) AS skipped_offsets,
       count(*) FILTER (unread) AS rows_added,
       count(*) FILTER (unread)
           + (SELECT count(*) FROM hub_bronze b WHERE b._eh_partition = msg_partition) AS total_rows
FROM placed GROUP BY msg_partition, committed_offset
