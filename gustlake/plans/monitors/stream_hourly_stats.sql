WITH $message_readings
SELECT device_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS reading_count,
       count(*) FILTER (status = 'FAULT') AS fault_count,
       avg(wind_speed_mps) FILTER (wind_speed_mps BETWEEN 0 AND 25) AS mean_wind_mps,
       avg(power_output_kw) FILTER (power_output_kw BETWEEN 0 AND 3000) AS mean_power_kw,
       max(nacelle_temp_c) FILTER (nacelle_temp_c BETWEEN -10 AND 60) AS max_temp_c
FROM readings GROUP BY 1, 2
