WITH gaps AS (
    SELECT _eh_partition, _eh_offset + 1 AS first_offset,
           lead(_eh_offset) OVER (PARTITION BY _eh_partition ORDER BY _eh_offset) - 1 AS last_offset
    FROM hub_bronze QUALIFY last_offset >= first_offset
)
SELECT _eh_partition, first_offset, last_offset, last_offset - first_offset + 1 AS missing_offsets,
       count(msg_offset) AS recoverable, missing_offsets - recoverable AS unrecoverable
FROM gaps LEFT JOIN hub_messages
    ON msg_partition = _eh_partition AND msg_offset BETWEEN first_offset AND last_offset
GROUP BY _eh_partition, first_offset, last_offset
