$records,
objects AS (SELECT *, $json_object AS doc FROM records),
repeating AS (
    SELECT file_name, line_no FROM objects, json_tree(doc) node
    GROUP BY file_name, line_no, node.parent, node.key HAVING count(*) > 1
),
unbroken AS (FROM objects ANTI JOIN repeating USING (file_name, line_no) WHERE doc IS NOT NULL),
broken AS (FROM records ANTI JOIN unbroken USING (file_name, line_no)),
members AS (
    SELECT file_name, line_no, wave, $member
    FROM unbroken, json_each(doc) e WHERE e.type != 'NULL'
)
