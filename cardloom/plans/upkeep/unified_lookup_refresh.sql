-- The rows that differ once the card and user rows from April 2025 on are known.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
early_cards AS (
    FROM payment_cards WHERE updated_at < TIMESTAMP '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
),
early_users AS (
    FROM card_users WHERE updated_at < TIMESTAMP '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)
SELECT
    t.line_no, t.card_id, ec.user_id AS old_user_id,
    c.user_id, c.credit_limit, c.status AS card_status, u.address, u.credit_score,
    (c.user_id, c.credit_limit, c.status) IS DISTINCT FROM (ec.user_id, ec.credit_limit, ec.status) AS card_changed,
    (u.address, u.credit_score) IS DISTINCT FROM (eu.address, eu.credit_score) AS user_changed
FROM card_transactions t
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN early_cards ec ON ec.id = t.card_id
LEFT JOIN early_users eu ON eu.id = ec.user_id
WHERE card_changed OR user_changed
