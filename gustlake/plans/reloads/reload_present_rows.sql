WITH $messages
SELECT * FROM messages SEMI JOIN hub_bronze USING (_eh_partition, _eh_offset)
