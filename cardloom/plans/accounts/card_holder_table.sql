-- Each current card with its current holder.
WITH
cards AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS card_rows FROM payment_cards WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
),
users AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS user_rows FROM card_users WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)
SELECT
    c.id AS card_id, c.user_id, c.brand, c.card_type, c.credit_limit, c.status, c.card_rows,
    u.full_name, u.address, u.city, u.yearly_income, u.credit_score, coalesce(u.user_rows, 0) AS user_rows
FROM cards c
LEFT JOIN users u ON u.id = c.user_id
