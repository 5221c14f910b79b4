WITH $placed_messages
SELECT msg_partition, count(*) AS retained_messages,
       count(*) FILTER (NOT is_stored) AS approx_missing
FROM placed GROUP BY msg_partition
