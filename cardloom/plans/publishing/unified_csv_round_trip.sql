-- The fused rows with empty text as null, which is all that a trip through CSV changes.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    t.* REPLACE (
        nullif(t.channel, '') AS channel, nullif(t.city, '') AS city, nullif(t.mcc, '') AS mcc,
        nullif(t.status, '') AS status, nullif(t.memo, '') AS memo
    ),
    nullif(c.brand, '') AS brand, nullif(u.full_name, '') AS full_name, nullif(u.address, '') AS address,
    nullif(m.mcc_description, '') AS mcc_description
FROM card_transactions t
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
