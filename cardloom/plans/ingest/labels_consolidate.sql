-- The last opinion of the label table beside that of the label documents.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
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
entries AS (
    SELECT file_id, e.id AS position, e.key AS id, e.value AS target
    FROM (FROM contents WHERE json_type(doc) = 'OBJECT'), json_each(doc) e
    QUALIFY row_number() OVER (PARTITION BY file_id, e.key ORDER BY e.id DESC) = 1
    UNION ALL
    SELECT
        file_id, e.id,
        if(json_exists(e.value, '$.transaction_id'), e.value ->> '$.transaction_id', e.value ->> '$.id'),
        e.value -> '$.target'
    FROM (FROM contents WHERE json_type(doc) = 'ARRAY'), json_each(doc) e
),
file_labels AS (
    SELECT
        file_id, position, try_cast(id AS BIGINT) AS transaction_id,
        CASE WHEN json_type(target) NOT IN ('OBJECT', 'ARRAY') THEN target ->> '$' END AS target
    FROM entries WHERE regexp_full_match(id, '[0-9]{1,18}')
),
file_winners AS (
    FROM file_labels
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_id DESC, position DESC) = 1
)
SELECT
    transaction_id, l.target AS table_target, f.target AS file_target,
    CASE
        WHEN f.file_id IS NULL THEN 'table_only'
        WHEN l.line_no IS NULL THEN 'file_only'
        WHEN l.target IS NOT DISTINCT FROM f.target THEN 'same'
        ELSE 'conflict'
    END AS agreement,
    coalesce(l.target, f.target) AS target
FROM labels l
FULL JOIN file_winners f USING (transaction_id)
WHERE transaction_id IS NOT NULL
