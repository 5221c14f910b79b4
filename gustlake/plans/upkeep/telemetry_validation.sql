SELECT $fields, _eh_partition, _eh_offset,
       concat_ws(',',
           if(regexp_full_match(device_id, 'WT-\d{4,}'), NULL, 'device_id'),
           if($instant IS NOT NULL, NULL, 'event_time'),
           if(nacelle_temp_c BETWEEN -10 AND 60, NULL, 'nacelle_temp_c'),
           if(power_output_kw BETWEEN 0 AND 3000, NULL, 'power_output_kw'),
           if(rotor_rpm BETWEEN 0 AND 20, NULL, 'rotor_rpm'),
           if(status IN ('OK', 'WARN', 'FAULT'), NULL, 'status'),
           if(wind_speed_mps BETWEEN 0 AND 25, NULL, 'wind_speed_mps')
       ) AS failed_fields
FROM hub_bronze WHERE failed_fields != ''
