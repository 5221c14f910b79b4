SELECT if(_eh_enqueued_ts < TIMESTAMPTZ '2026-03-05 00:00:00+00' AND NOT EXISTS (
           FROM hub_messages WHERE msg_partition = _eh_partition AND msg_offset = _eh_offset
       ), 'history', 'main') AS table_name, *
FROM hub_bronze
