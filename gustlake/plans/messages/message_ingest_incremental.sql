SELECT run_no, msg_partition AS _eh_partition,
       count(*) FILTER (read_by = run_no) AS rows_added,
       min(msg_offset) FILTER (read_by = run_no) AS first_offset,
       max(msg_offset) FILTER (read_by = run_no) AS last_offset,
       count(*) FILTER (read_by <= run_no) AS total_rows
FROM (
    SELECT *, unnest([1, 2, 3]) AS run_no,
           if(enqueued_ts < TIMESTAMPTZ '2026-03-08 12:00:00Z', 1, 2) AS read_by
    FROM hub_messages
)
GROUP BY run_no, msg_partition
