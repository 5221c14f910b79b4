WITH $dead_letters,
corrected_members AS (
    SELECT * REPLACE (coalesce(number, CASE
        WHEN regexp_full_match(content, ' *-?[0-9]+([.,][0-9]+)? *')
        THEN try_cast(replace(trim(content), ',', '.') AS DOUBLE)
    END) AS number)
    FROM payload_members
),
stored AS (
    SELECT _eh_partition AS msg_partition, _eh_offset AS msg_offset, count(*) AS earlier_rows
    FROM hub_bronze GROUP BY ALL
),
inserted AS (
    SELECT msg_partition, msg_offset, 1 AS new_rows, $typed_fields
    FROM corrected_members ANTI JOIN stored USING (msg_partition, msg_offset)
    GROUP BY msg_partition, msg_offset
    HAVING NOT bool_or(key IN ($measure_names) AND kind != 'null' AND number IS NULL)
)
SELECT msg_partition, msg_offset, enqueued_ts, reason,
       CASE WHEN earlier_rows > 0 THEN 'present' WHEN new_rows > 0 THEN 'loaded' ELSE 'dead' END
           AS outcome,
       $fields, coalesce(earlier_rows, new_rows, 0) AS stored_rows
FROM dead_letters
LEFT JOIN stored USING (msg_partition, msg_offset)
LEFT JOIN inserted USING (msg_partition, msg_offset)
