device_id, event_ts, wind_speed_mps, rotor_rpm, power_output_kw, nacelle_temp_c, status,
_eh_partition, _eh_offset, _eh_enqueued_ts
