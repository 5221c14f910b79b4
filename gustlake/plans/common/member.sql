-- What a row `e` of json_each says about one member of an object.
e.key,
CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(e.type) END AS kind,
json_extract_string(e.value, '$') AS content,
e.type LIKE '%BIGINT' AND try_cast(content AS BIGINT) IS NOT NULL AS is_whole,
CASE WHEN kind = 'number' OR content IN ('NaN', 'Infinity', '-Infinity')
     THEN try_cast(content AS DOUBLE) END AS number
