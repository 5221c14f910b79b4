-- The type that a group of values has in common.
CASE WHEN bool_and(is_whole) THEN 'bigint' WHEN bool_and(kind = 'number') THEN 'double'
     WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END
