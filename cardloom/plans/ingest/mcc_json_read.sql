-- The codes of each valid edition of the code list.
WITH
editions AS (
    FROM (SELECT file_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM mcc_files)
    WHERE json_type(doc) = 'OBJECT'
),
codes AS (
    SELECT
        file_id, e.key AS mcc,
        CASE WHEN json_type(e.value) NOT IN ('OBJECT', 'ARRAY') THEN e.value ->> '$' END AS mcc_description
    FROM editions, json_each(doc) e
    QUALIFY row_number() OVER (PARTITION BY file_id, e.key ORDER BY e.id DESC) = 1
)
SELECT file_id, mcc, mcc_description FROM codes
