-- The outcome of each record in the JSON-lines label files.
WITH
lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS record_no
    FROM (SELECT file_id, string_split(body, chr(10)) AS parts FROM label_files WHERE file_name LIKE '%.jsonl')
),
records AS (
    SELECT
        file_id, record_no,
        CASE WHEN json_valid(line) THEN line::JSON END AS doc,
        if(json_exists(doc, '$.transaction_id'), doc ->> '$.transaction_id', doc ->> '$.id') AS id
    FROM lines WHERE regexp_matches(line, '[^ \t\r]')
)
SELECT
    file_id, record_no,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN regexp_full_match(id, '[0-9]{1,18}') THEN 'ok'
        ELSE 'bad_key'
    END AS outcome,
    CASE WHEN outcome = 'ok' THEN id::BIGINT END AS transaction_id,
    CASE WHEN json_type(doc, '$.target') NOT IN ('OBJECT', 'ARRAY') THEN doc ->> '$.target' END AS target
FROM records
