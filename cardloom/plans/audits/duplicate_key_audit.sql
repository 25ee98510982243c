-- The repeated keys of each source, with their numbers of rows and of different rows.
WITH
keyed AS (
    SELECT
        'card_transactions' AS source_table, id::TEXT AS key_value, line_no,
        to_json((card_id, occurred_at, amount, channel, merchant_id, city, mcc, status, memo)) AS content
    FROM card_transactions
    UNION ALL
    SELECT
        'fraud_labels', transaction_id::TEXT, line_no,
        to_json((target, labelled_at))
    FROM fraud_labels
    UNION ALL
    SELECT
        'payment_cards', id::TEXT, line_no,
        to_json((user_id, brand, card_type, credit_limit, status, replaces_id, updated_at))
    FROM payment_cards
    UNION ALL
    SELECT
        'card_users', id::TEXT, line_no,
        to_json((full_name, birth_year, address, city, email, yearly_income, credit_score, updated_at))
    FROM card_users
    UNION ALL
    SELECT
        'mcc_codes', mcc::TEXT, line_no,
        to_json((mcc, mcc_description))
    FROM mcc_codes
)
SELECT
    source_table, key_value, count(*) AS row_count, count(DISTINCT content) AS variant_count,
    variant_count > 1 AS conflicting, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY source_table, key_value
HAVING count(*) > 1
