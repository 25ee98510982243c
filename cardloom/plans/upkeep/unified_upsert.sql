-- The fused latest version of each transaction id.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    t.id, t.line_no, t.card_id, t.occurred_at, t.amount, t.status, t.delivered_on,
    count(*) OVER (PARTITION BY t.id) AS version_count,
    l.target, c.user_id, u.full_name, m.mcc_description
FROM card_transactions t
LEFT JOIN labels l ON l.transaction_id = t.id
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
WHERE t.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY t.delivered_on DESC, t.line_no DESC) = 1
