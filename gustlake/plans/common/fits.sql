-- Whether a member fits the type named `wanted`.
CASE wanted WHEN 'string' THEN true WHEN 'double' THEN number IS NOT NULL
            WHEN 'bigint' THEN is_whole WHEN 'struct' THEN kind = 'object'
            ELSE kind IS NOT DISTINCT FROM wanted END
