-- Each code list's key type and the transactions that it would describe.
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
),
lists AS (
    SELECT
        file_id, bool_and(regexp_full_match(mcc, '[0-9]{1,18}')) AS all_integers,
        list(mcc) AS texts, list(DISTINCT try_cast(mcc AS BIGINT)) AS numbers
    FROM codes GROUP BY file_id
),
usage AS (
    SELECT mcc, CASE WHEN regexp_full_match(mcc, '[0-9]{1,18}') THEN mcc::BIGINT END AS number, count(*) AS row_count
    FROM card_transactions GROUP BY mcc
)
SELECT
    file_id,
    if(all_integers, 'bigint', 'string') AS key_type,
    if(all_integers, len(numbers), len(texts)) AS code_count,
    matched_rows,
    (SELECT count(*) FROM card_transactions) - matched_rows AS unmatched_rows
FROM (
    SELECT *, (
        SELECT coalesce(sum(row_count), 0)::BIGINT FROM usage
        WHERE if(all_integers, list_contains(numbers, number), list_contains(texts, mcc))
    ) AS matched_rows
    FROM lists
)
