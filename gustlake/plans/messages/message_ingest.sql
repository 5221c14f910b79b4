WITH $messages
SELECT * FROM messages
