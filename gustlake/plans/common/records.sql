-- The non-blank lines of the landed files.
records AS (
    SELECT * FROM (
        SELECT file_name, wave, unnest(lines) AS body, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split_regex(file_text, '\r?\n') AS lines FROM landing_files)
    )
    WHERE trim(body, ' ' || chr(9)) != ''
)
