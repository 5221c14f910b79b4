WITH $placed_messages,
final_rows AS (
    SELECT _eh_partition, _eh_offset, 'before' AS origin FROM hub_bronze
    UNION ALL
    SELECT msg_partition, msg_offset, if(unread, 'consumed', 'merged')
    FROM placed WHERE unread OR NOT is_stored
)
SELECT _eh_partition, count(*) FILTER (origin = 'before') AS rows_before,
       count(*) FILTER (origin = 'merged') AS merged_rows,
       count(*) FILTER (origin = 'consumed') AS consumed_rows,
       count(*) AS rows_after, count(*) - count(DISTINCT _eh_offset) AS repeated_rows
FROM final_rows GROUP BY _eh_partition
