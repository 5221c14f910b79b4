WITH $messages
SELECT _eh_partition, count(*) AS row_count, count(*) AS distinct_offsets,
       min(_eh_offset) AS first_offset, max(_eh_offset) AS last_offset,
       count(*) FILTER (
           coalesce(device_id, event_time, status) IS NULL
           AND coalesce(wind_speed_mps, rotor_rpm, power_output_kw, nacelle_temp_c) IS NULL
       ) AS blank_rows
FROM messages GROUP BY _eh_partition
