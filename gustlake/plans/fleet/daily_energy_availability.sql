WITH $first_readings,
timed AS (
    SELECT *, least(
        epoch_us(lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)) - epoch_us(event_ts),
        600000000
    ) / 1e6 AS lasts
    FROM readings
)
SELECT device_id, event_ts::DATE AS event_day, count(*) AS reading_count,
       sum(lasts) AS covered_seconds, sum(if(status = 'FAULT', lasts, 0)) AS fault_seconds,
       sum(if(status = 'FAULT', 0, lasts)) / covered_seconds AS availability,
       sum(power_output_kw * lasts / 3600) FILTER (power_output_kw BETWEEN 0 AND 3000) AS energy_kwh
FROM timed GROUP BY 1, 2
