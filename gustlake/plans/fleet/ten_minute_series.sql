WITH $first_readings,
points AS (
    SELECT * FROM (
        SELECT device_id, epoch_us(event_ts) AS moment, unnest([$measure_names]) AS measure,
               unnest([wind_speed_mps, rotor_rpm, power_output_kw, nacelle_temp_c]) AS value,
               unnest([0, 0, 0, -10]) AS low, unnest([25, 20, 3000, 60]) AS high
        FROM readings
    )
    WHERE value BETWEEN low AND high
),
marks AS (
    SELECT DISTINCT device_id, measure, (moment // 600000000 + step) * 600000000 AS mark
    FROM points, range(-1, 8) steps (step)
),
neighbours AS (
    SELECT device_id, measure, mark,
           max(moment) FILTER (moment <= mark) AS t0,
           arg_max(value, moment) FILTER (moment <= mark) AS v0,
           min(moment) FILTER (moment >= mark) AS t1,
           arg_min(value, moment) FILTER (moment >= mark) AS v1
    FROM marks JOIN points USING (device_id, measure)
    WHERE abs(moment - mark) <= 3600000000
    GROUP BY ALL
),
bridged AS (
    SELECT *, if(t0 = t1, v0, v0 + (v1 - v0) * (mark - t0) / (t1 - t0)) AS value
    FROM neighbours WHERE t1 - t0 <= 3600000000
)
SELECT device_id, make_timestamp(mark) AS grid_ts,
       max(value) FILTER (measure = 'wind_speed_mps') AS wind_speed_mps,
       max(value) FILTER (measure = 'rotor_rpm') AS rotor_rpm,
       max(value) FILTER (measure = 'power_output_kw') AS power_output_kw,
       max(value) FILTER (measure = 'nacelle_temp_c') AS nacelle_temp_c
FROM bridged GROUP BY device_id, mark
