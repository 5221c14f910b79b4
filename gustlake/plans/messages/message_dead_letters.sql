WITH $dead_letters
SELECT * FROM dead_letters
