WITH all_rows AS (
    SELECT *, $instant AS event_ts
    FROM (
        SELECT *, 'messages' AS source_kind FROM hub_bronze
        UNION ALL BY NAME SELECT *, 'files' AS source_kind FROM file_bronze
    )
)
SELECT device_id, event_ts, wind_speed_mps, rotor_rpm, power_output_kw, nacelle_temp_c, status,
       source_kind, count(*) OVER (PARTITION BY device_id, event_ts) AS copy_count
FROM all_rows WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id, event_ts
    ORDER BY source_kind DESC, _eh_enqueued_ts, _eh_partition, _eh_offset, _ingest_ts,
             _source_file, $fields
)
