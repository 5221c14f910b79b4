SELECT * FROM turbine_outbox SEMI JOIN hub_bronze USING (device_id, event_time)
