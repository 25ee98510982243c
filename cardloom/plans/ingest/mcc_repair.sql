-- The unlisted codes in use, each with the listed codes that stand for the same number.
WITH
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
unlisted AS (
    SELECT mcc, count(*) AS row_count FROM card_transactions ANTI JOIN codes USING (mcc) WHERE mcc IS NOT NULL GROUP BY mcc
)
SELECT
    u.mcc, u.row_count,
    CASE count(c.mcc) WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS outcome,
    if(count(c.mcc) = 1, min(c.mcc), NULL) AS repaired_mcc,
    if(count(c.mcc) = 1, min(c.mcc_description), NULL) AS mcc_description
FROM unlisted u
LEFT JOIN (FROM codes WHERE regexp_full_match(mcc, '[0-9]{1,18}')) c
    ON regexp_full_match(u.mcc, ' *[0-9]{1,18}(\.0+)? *')
    AND try_cast(c.mcc AS BIGINT) = try_cast(split_part(trim(u.mcc), '.', 1) AS BIGINT)
GROUP BY u.mcc, u.row_count
