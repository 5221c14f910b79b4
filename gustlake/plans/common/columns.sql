$record_members,
-- Types are spelled out one level deep, which is as far as telemetry is nested.
inner_members AS (
    SELECT wave, outer_key, outer_kind, $member
    FROM (
        SELECT wave, key AS outer_key, kind AS outer_kind,
               if(kind IN ('object', 'array'), content, NULL) AS doc
        FROM members
    ), json_each(doc) e
    WHERE e.type != 'NULL'
),
inner_types AS (
    SELECT wave, outer_key AS key, string_agg(label || inner_type, ',' ORDER BY name) AS inside
    FROM (
        SELECT wave, outer_key, if(outer_kind = 'object', key, NULL) AS name,
               coalesce(name || ':', '') AS label, $common_type AS inner_type
        FROM inner_members GROUP BY wave, outer_key, name
        QUALIFY 1 = row_number() OVER (
            PARTITION BY wave, outer_key, lower(name) ORDER BY count(*) DESC, name
        )
    )
    GROUP BY ALL
),
wave_keys AS (
    SELECT wave, key, value_count,
           CASE outer_type WHEN 'object' THEN coalesce('struct<' || inside || '>', 'string')
                           WHEN 'array' THEN 'array<' || coalesce(inside, 'string') || '>'
                           ELSE outer_type END AS inferred_type
    FROM (
        SELECT wave, key, count(*) AS value_count, $common_type AS outer_type
        FROM members GROUP BY wave, key
    ) LEFT JOIN inner_types USING (wave, key)
),
wave_columns AS (
    SELECT wave, key AS column_name, inferred_type,
           if(key = 'wind_speed_mps', 'double', inferred_type) AS final_type,
           coalesce(value_count, 0) AS value_count
    FROM wave_keys
    FULL JOIN (SELECT DISTINCT wave, 'wind_speed_mps' AS key FROM landing_files) USING (wave, key)
    WHERE lower(key) NOT IN ('_rescued_data', '_ingest_ts', '_source_file')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY wave, lower(key) ORDER BY key != 'wind_speed_mps', value_count DESC, key
    )
),
stored_columns AS (
    FROM wave_columns QUALIFY wave = min(wave) OVER (PARTITION BY lower(column_name))
)
