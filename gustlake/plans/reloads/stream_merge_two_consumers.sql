WITH $placed_messages,
final_rows AS (
    SELECT _eh_partition, _eh_offset, false AS inserted FROM hub_bronze
    UNION ALL SELECT msg_partition, msg_offset, true FROM placed WHERE NOT is_stored
)
SELECT _eh_partition, count(*) FILTER (NOT inserted) AS rows_before,
       count(*) FILTER (inserted) AS rows_inserted, count(*) AS rows_after,
       count(DISTINCT _eh_offset) AS distinct_offsets
FROM final_rows GROUP BY _eh_partition
