-- Each transaction with the card and user versions in effect when it was made.
WITH
with_cards AS (
    SELECT
        t.line_no, t.id, t.card_id, t.occurred_at,
        c.user_id, c.credit_limit, c.status AS card_status, c.updated_at AS card_updated_at
    FROM card_transactions t
    LEFT JOIN payment_cards c ON c.id = t.card_id AND c.updated_at <= t.occurred_at
    QUALIFY row_number() OVER (PARTITION BY t.line_no ORDER BY c.updated_at DESC, c.line_no DESC) = 1
)
SELECT t.*, u.city AS user_city, u.credit_score, u.updated_at AS user_updated_at
FROM with_cards t
LEFT JOIN card_users u ON u.id = t.user_id AND u.updated_at <= t.occurred_at
QUALIFY row_number() OVER (PARTITION BY t.line_no ORDER BY u.updated_at DESC, u.line_no DESC) = 1
