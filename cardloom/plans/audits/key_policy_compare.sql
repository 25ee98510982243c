-- What each merchant code in use finds under three key policies.
WITH
usage AS (SELECT coalesce(mcc, '') AS mcc, count(*) AS row_count FROM card_transactions GROUP BY 1),
texts AS (
    SELECT coalesce(mcc, '') AS code, arg_max_null(mcc_description, line_no) AS description
    FROM mcc_codes GROUP BY code
),
numbers AS (
    SELECT try_cast(mcc AS BIGINT) AS code, arg_max_null(mcc_description, line_no) AS description
    FROM mcc_codes WHERE regexp_full_match(mcc, '[0-9]{1,18}') GROUP BY code
)
SELECT
    mcc, row_count,
    t.description AS by_text,
    CASE WHEN mcc <> '' THEN t.description END AS by_filled_text,
    n.description AS by_integer,
    by_text IS NOT DISTINCT FROM by_filled_text AND by_text IS NOT DISTINCT FROM by_integer AS policies_agree
FROM usage
LEFT JOIN texts t ON t.code = mcc
LEFT JOIN numbers n ON n.code = CASE WHEN regexp_full_match(mcc, '[0-9]{1,18}') THEN mcc::BIGINT END
