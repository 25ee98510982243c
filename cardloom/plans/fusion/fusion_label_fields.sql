-- Every field of every JSON label, beside the transactions that it names.
WITH
documents AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM label_files WHERE file_name LIKE '%.json'
),
contents AS (
    SELECT
        file_id,
        if(list_distinct(json_keys(doc)) = ['target'] AND json_type(doc, '$.target') = 'OBJECT', doc -> '$.target', doc) AS doc
    FROM documents
),
elements AS (
    SELECT file_id, e.value AS doc FROM (FROM contents WHERE json_type(doc) = 'ARRAY'), json_each(doc) e
    UNION ALL
    SELECT file_id, CASE WHEN json_valid(line) THEN line::JSON END
    FROM (SELECT file_id, unnest(string_split(body, chr(10))) AS line FROM label_files WHERE file_name LIKE '%.jsonl')
),
records AS (
    SELECT file_id, doc, if(json_exists(doc, '$.transaction_id'), 'transaction_id', 'id') AS id_name
    FROM elements WHERE json_type(doc) = 'OBJECT'
),
nodes AS (
    SELECT file_id, e.key AS label_id, 'target' AS field_name, e.value AS node
    FROM (FROM contents WHERE json_type(doc) = 'OBJECT'), json_each(doc) e
    QUALIFY row_number() OVER (PARTITION BY file_id, e.key ORDER BY e.id DESC) = 1
    UNION ALL
    SELECT file_id, json_extract_string(doc, '/' || id_name), field_name, json_extract(doc, '/' || field_name)
    FROM records, unnest(list_distinct(list_append(json_keys(doc), 'target'))) AS names(field_name)
    WHERE field_name != id_name AND json_type(doc, '/' || id_name) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT
    t.line_no, t.id, file_id, label_id, field_name,
    CASE WHEN json_type(node) NOT IN ('OBJECT', 'ARRAY') THEN node ->> '$' END AS field_value
FROM card_transactions t
FULL JOIN nodes ON t.id = if(regexp_full_match(label_id, '[0-9]{1,18}'), try_cast(label_id AS BIGINT), NULL)
