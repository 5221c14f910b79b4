WITH objects AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, $json_object AS doc
    FROM (SELECT *, _rescued_data AS body FROM file_bronze WHERE _rescued_data IS NOT NULL)
),
repeating AS (
    SELECT row_no FROM objects, json_tree(doc) node
    GROUP BY row_no, node.parent, node.key HAVING count(*) > 1
),
candidates AS (
    SELECT row_no, $member
    FROM (FROM objects ANTI JOIN repeating USING (row_no)), json_each(doc) e
    WHERE regexp_full_match(e.key, '[A-Za-z_]+')
    QUALIFY e.key = min(e.key) OVER (PARTITION BY row_no, lower(e.key))
),
offers AS (
    SELECT row_no, $typed_fields
    FROM (
        SELECT row_no, lower(key) AS key, if(kind = 'string', content, NULL) AS content,
               CASE WHEN kind = 'number' OR regexp_full_match(content, ' *-?\d+([.,]\d+)? *')
                    THEN replace(content, ',', '.')::DOUBLE END AS number
        FROM candidates
    )
    GROUP BY row_no
)
SELECT coalesce(o.device_id, n.device_id) AS device_id,
       coalesce(o.event_time, n.event_time) AS event_time,
       coalesce(o.wind_speed_mps, n.wind_speed_mps) AS wind_speed_mps,
       coalesce(o.rotor_rpm, n.rotor_rpm) AS rotor_rpm,
       coalesce(o.power_output_kw, n.power_output_kw) AS power_output_kw,
       coalesce(o.nacelle_temp_c, n.nacelle_temp_c) AS nacelle_temp_c,
       coalesce(o.status, n.status) AS status,
       _source_file,
       concat_ws(',',
           if(o.device_id IS NULL AND n.device_id IS NOT NULL, 'device_id', NULL),
           if(o.event_time IS NULL AND n.event_time IS NOT NULL, 'event_time', NULL),
           if(o.nacelle_temp_c IS NULL AND n.nacelle_temp_c IS NOT NULL, 'nacelle_temp_c', NULL),
           if(o.power_output_kw IS NULL AND n.power_output_kw IS NOT NULL, 'power_output_kw', NULL),
           if(o.rotor_rpm IS NULL AND n.rotor_rpm IS NOT NULL, 'rotor_rpm', NULL),
           if(o.status IS NULL AND n.status IS NOT NULL, 'status', NULL),
           if(o.wind_speed_mps IS NULL AND n.wind_speed_mps IS NOT NULL, 'wind_speed_mps', NULL)
       ) AS repaired_fields
FROM objects o JOIN offers n USING (row_no)
WHERE repaired_fields != ''
