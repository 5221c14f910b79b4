WITH $messages
SELECT * FROM messages ANTI JOIN hub_bronze USING (_eh_partition, _eh_offset)
