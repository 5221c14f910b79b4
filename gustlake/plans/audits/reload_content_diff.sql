WITH $messages,
compared AS (
    SELECT _eh_partition, _eh_offset, list_filter([
        if(b.device_id IS DISTINCT FROM m.device_id, 'device_id', NULL),
        if(b.event_time IS DISTINCT FROM m.event_time, 'event_time', NULL),
        if(b.wind_speed_mps IS DISTINCT FROM m.wind_speed_mps, 'wind_speed_mps', NULL),
        if(b.rotor_rpm IS DISTINCT FROM m.rotor_rpm, 'rotor_rpm', NULL),
        if(b.power_output_kw IS DISTINCT FROM m.power_output_kw, 'power_output_kw', NULL),
        if(b.nacelle_temp_c IS DISTINCT FROM m.nacelle_temp_c, 'nacelle_temp_c', NULL),
        if(b.status IS DISTINCT FROM m.status, 'status', NULL)
    ], lambda name: name IS NOT NULL) AS differing
    FROM hub_bronze b JOIN messages m USING (_eh_partition, _eh_offset)
)
SELECT _eh_partition, _eh_offset, count(*) AS stored_rows,
       count(*) FILTER (len(differing) > 0) AS differing_rows,
       array_to_string(list_sort(list_distinct(flatten(list(differing)))), ',') AS differing_fields
FROM compared GROUP BY _eh_partition, _eh_offset HAVING differing_rows > 0
