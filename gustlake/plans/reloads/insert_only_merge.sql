SELECT $fields, false AS inserted FROM hub_bronze
UNION ALL
SELECT $fields, true FROM turbine_outbox ANTI JOIN hub_bronze USING (device_id, event_time)
