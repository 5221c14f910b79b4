WITH $first_readings,
kept AS (
    SELECT device_id, event_ts, round(nacelle_temp_c * 10)::BIGINT AS tenths
    FROM readings WHERE nacelle_temp_c BETWEEN -10 AND 60
)
SELECT device_id, event_ts, tenths / 10 AS nacelle_temp_c, count(*) OVER baseline AS baseline_count,
       avg(tenths) OVER baseline / 10 AS baseline_mean_c
FROM kept
WINDOW baseline AS (
    PARTITION BY device_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_count >= 3 AND (tenths - 100) * baseline_count > sum(tenths) OVER baseline
