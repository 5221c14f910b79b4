WITH delays AS (
    SELECT date_trunc('hour', timezone('UTC', _eh_enqueued_ts)) AS hour_start,
           epoch_us(_eh_enqueued_ts) - epoch_us($instant) AS send_us,
           epoch_us(_ingest_ts) - epoch_us(_eh_enqueued_ts) AS load_us
    FROM hub_bronze
),
hours AS (
    SELECT hour_start, count(*) AS row_count, count(send_us) AS timed_rows,
           list(send_us ORDER BY send_us) AS sends, list(load_us ORDER BY load_us) AS loads
    FROM delays GROUP BY hour_start
)
SELECT hour_start, row_count, timed_rows,
       sends[(50 * timed_rows + 99) // 100] AS send_p50_us,
       sends[(95 * timed_rows + 99) // 100] AS send_p95_us,
       sends[timed_rows] AS send_max_us,
       loads[(50 * row_count + 99) // 100] AS load_p50_us,
       loads[(95 * row_count + 99) // 100] AS load_p95_us,
       loads[row_count] AS load_max_us
FROM hours
