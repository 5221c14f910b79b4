WITH $messages
SELECT hub_bronze.*, number AS blade_pitch_deg
FROM hub_bronze LEFT JOIN (FROM payload_members WHERE key = 'blade_pitch_deg')
    ON _eh_partition = msg_partition AND _eh_offset = msg_offset
