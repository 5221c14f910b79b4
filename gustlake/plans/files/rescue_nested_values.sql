WITH $record_members,
declared (parent, key, wanted) AS (
    VALUES ('', 'device_id', 'string'), ('', 'event_time', 'string'),
           ('', 'wind_speed_mps', 'double'), ('', 'rotor_rpm', 'double'),
           ('', 'power_output_kw', 'double'), ('', 'nacelle_temp_c', 'double'),
           ('', 'status', 'string'), ('', 'blade_pitch_deg', 'double'),
           ('', 'grid_connected', 'boolean'), ('', 'error_code', 'bigint'),
           ('', 'gearbox', 'struct'), ('', 'alarms', 'array'), ('', 'service_note', 'string'),
           ('gearbox.', 'oil_temp_c', 'double'), ('gearbox.', 'vibration_mm_s', 'double')
),
all_values AS (
    SELECT file_name, '' AS parent, key, kind, content, is_whole, number FROM members
    UNION ALL
    SELECT file_name, 'gearbox.', $member
    FROM (
        SELECT file_name, if(key = 'gearbox' AND kind = 'object', content, NULL) AS doc FROM members
    ), json_each(doc) e
    WHERE e.type != 'NULL'
)
SELECT file_name, parent || key AS field_path, if(wanted IS NULL, 'unknown', 'misfit') AS reason,
       kind AS json_kind, if(kind = 'string', content, NULL) AS text_value
FROM all_values LEFT JOIN declared USING (parent, key) WHERE NOT ($fits)
UNION ALL SELECT file_name, '_raw', 'broken', 'string', body FROM broken
