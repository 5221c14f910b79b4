SELECT $fields, blade_pitch_deg, _rescued_data, _ingest_ts, _source_file
FROM (FROM file_bronze UNION ALL BY NAME FROM turbine_outbox)
