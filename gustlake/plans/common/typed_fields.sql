-- The telemetry fields out of the members of one object.
max(content) FILTER (key = 'device_id') AS device_id,
max(content) FILTER (key = 'event_time') AS event_time,
max(number) FILTER (key = 'wind_speed_mps') AS wind_speed_mps,
max(number) FILTER (key = 'rotor_rpm') AS rotor_rpm,
max(number) FILTER (key = 'power_output_kw') AS power_output_kw,
max(number) FILTER (key = 'nacelle_temp_c') AS nacelle_temp_c,
max(content) FILTER (key = 'status') AS status
