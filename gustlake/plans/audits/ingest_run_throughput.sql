SELECT stream_id, run_id, min(batch_ts) AS started_ts, count(busy_rows) AS batch_count,
       coalesce(sum(busy_rows), 0)::BIGINT AS total_rows, sum(ms)::BIGINT AS busy_ms,
       first(batch_id ORDER BY ms DESC, batch_id) FILTER (ms IS NOT NULL) AS slowest_batch_id,
       1000 * sum(busy_rows) FILTER (ms IS NOT NULL) / nullif(busy_ms, 0) AS rows_per_second
FROM (
    SELECT DISTINCT *, if(input_rows > 0, input_rows, NULL) AS busy_rows,
                    if(input_rows > 0, trigger_ms, NULL) AS ms
    FROM batch_progress
)
GROUP BY stream_id, run_id
