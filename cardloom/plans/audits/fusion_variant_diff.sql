-- The rows that the last-row-wins and the keep-every-match fusion give a different number of times.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
variants AS (
    SELECT 'a' AS variant, t.line_no, l.target, c.user_id, c.credit_limit, u.credit_score, m.mcc_description
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN users u ON u.id = c.user_id
    LEFT JOIN codes m ON m.mcc = t.mcc
    UNION ALL
    SELECT 'b', t.line_no, l.target, c.user_id, c.credit_limit, u.credit_score, m.mcc_description
    FROM card_transactions t
    LEFT JOIN fraud_labels l ON l.transaction_id = t.id
    LEFT JOIN payment_cards c ON c.id = t.card_id
    LEFT JOIN card_users u ON u.id = c.user_id
    LEFT JOIN mcc_codes m ON CASE WHEN regexp_full_match(m.mcc, '[0-9]{1,18}') THEN m.mcc::BIGINT END
        = CASE WHEN regexp_full_match(t.mcc, '[0-9]{1,18}') THEN t.mcc::BIGINT END
)
SELECT * EXCLUDE (variant), count(*) FILTER (variant = 'a') AS rows_a, count(*) FILTER (variant = 'b') AS rows_b
FROM variants
GROUP BY ALL
HAVING rows_a <> rows_b
