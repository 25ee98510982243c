-- The shape and size of each JSON label document.
WITH
documents AS (
    SELECT file_id, file_name, CASE WHEN json_valid(body) THEN json(body) END AS doc
    FROM label_files WHERE file_name LIKE '%.json'
)
SELECT
    file_id, file_name,
    CASE
        WHEN doc IS NULL THEN 'invalid'
        WHEN doc::VARCHAR IN ('{}', '[]') THEN 'empty'
        WHEN list_distinct(json_keys(doc)) = ['target'] AND json_type(doc, '$.target') = 'OBJECT' THEN 'nested_map'
        WHEN json_type(doc) = 'OBJECT' THEN 'map'
        WHEN json_exists(doc, '$[0].transaction_id') THEN 'records'
        WHEN json_exists(doc, '$[0].id') THEN 'id_records'
        ELSE 'unusable'
    END AS shape,
    CASE
        WHEN shape = 'map' THEN list_unique(json_keys(doc))
        WHEN shape = 'nested_map' THEN list_unique(json_keys(doc, '$.target'))
        WHEN shape IN ('records', 'id_records') THEN json_array_length(doc)
        ELSE 0
    END::BIGINT AS entry_count
FROM documents
