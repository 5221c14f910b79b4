$columns,
-- Each member against its stored column, and the rows that the records then give.
inner_misfits AS (
    SELECT DISTINCT file_name, line_no, outer_key AS key
    FROM (
        SELECT file_name, line_no, outer_key, final_type, $member,
               coalesce(
                   nullif(regexp_extract(final_type, '^array<(\w+)>', 1), ''),
                   regexp_extract(final_type, '[<,]' || regexp_escape(e.key) || ':(\w+)', 1)
               ) AS wanted
        FROM (
            SELECT file_name, line_no, key AS outer_key, final_type,
                   if(kind IN ('object', 'array') AND final_type LIKE '%>', content, NULL) AS doc
            FROM members JOIN stored_columns ON key = column_name
        ), json_each(doc) e
        WHERE e.type != 'NULL'
    )
    WHERE NOT ($fits)
),
sorted_members AS (
    SELECT file_name, line_no, key,
           if($fits, content, NULL) AS content,
           if(($fits) AND wanted IN ('double', 'bigint'), number, NULL) AS number,
           NOT ($fits) OR inner_misfits.key IS NOT NULL AS rescued
    FROM (
        SELECT members.*, regexp_extract(final_type, '^\w+') AS wanted
        FROM members LEFT JOIN stored_columns ON key = column_name
    ) LEFT JOIN inner_misfits USING (file_name, line_no, key)
    UNION ALL SELECT file_name, line_no, '_raw', NULL, NULL, true FROM broken
),
loaded AS (
    SELECT $typed_fields,
           max(number) FILTER (key = 'blade_pitch_deg') AS blade_pitch_deg,
           string_agg(key, ',' ORDER BY key) FILTER (rescued) AS rescued_keys,
           file_name, wave
    FROM records LEFT JOIN sorted_members USING (file_name, line_no)
    GROUP BY file_name, line_no, wave
)
