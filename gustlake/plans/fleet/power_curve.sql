WITH $first_readings,
kept AS (
    SELECT device_id, floor(2 * wind_speed_mps)::INT AS wind_bin, power_output_kw AS kw,
           avg(power_output_kw) OVER (PARTITION BY floor(2 * wind_speed_mps)) AS fleet_kw
    FROM readings
    WHERE status = 'OK' AND wind_speed_mps BETWEEN 0 AND 25 AND power_output_kw BETWEEN 0 AND 3000
)
SELECT device_id, wind_bin, count(*) AS reading_count, avg(kw) AS mean_power_kw,
       min(kw) AS min_power_kw, max(kw) AS max_power_kw, max(fleet_kw) AS fleet_mean_power_kw
FROM kept GROUP BY device_id, wind_bin
