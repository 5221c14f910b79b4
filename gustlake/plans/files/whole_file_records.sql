WITH objects AS (
    SELECT file_name, $json_object AS doc
    FROM (SELECT file_name, file_text AS body FROM landing_files)
    WHERE regexp_matches(body, '[^\s\v]')
),
repeating AS (
    SELECT file_name FROM objects, json_tree(doc) node
    GROUP BY file_name, node.parent, node.key HAVING count(*) > 1
),
documents AS (FROM objects ANTI JOIN repeating USING (file_name) WHERE doc IS NOT NULL),
members AS (SELECT file_name, $member FROM documents, json_each(doc) e)
SELECT file_name, file_name IN (SELECT file_name FROM documents) AS is_document, $typed_fields
FROM objects LEFT JOIN members USING (file_name) GROUP BY file_name
