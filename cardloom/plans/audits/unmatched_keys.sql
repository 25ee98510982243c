-- The keys that transactions need and the lookups lack.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
gaps AS (
    SELECT 'cards' AS lookup, t.card_id::TEXT AS missing_key, t.amount, t.delivered_on
    FROM card_transactions t ANTI JOIN cards c ON c.id = t.card_id
    UNION ALL
    SELECT 'users', c.user_id::TEXT, t.amount, t.delivered_on
    FROM card_transactions t JOIN cards c ON c.id = t.card_id ANTI JOIN users u ON u.id = c.user_id
    UNION ALL
    SELECT 'codes', t.mcc, t.amount, t.delivered_on
    FROM card_transactions t ANTI JOIN codes m ON m.mcc = t.mcc
)
SELECT
    lookup, missing_key, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total,
    min(delivered_on) AS first_delivery, max(delivered_on) AS last_delivery
FROM gaps
WHERE missing_key IS NOT NULL
GROUP BY lookup, missing_key
