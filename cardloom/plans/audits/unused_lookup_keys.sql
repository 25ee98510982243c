-- The lookup keys that no transaction reaches.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
used_cards AS (FROM cards c SEMI JOIN card_transactions t ON t.card_id = c.id),
unused AS (
    SELECT 'labels' AS lookup, l.transaction_id::TEXT AS unused_key, l.line_no
    FROM fraud_labels l ANTI JOIN card_transactions t ON t.id = l.transaction_id
    UNION ALL
    SELECT 'cards', c.id::TEXT, c.line_no FROM payment_cards c ANTI JOIN card_transactions t ON t.card_id = c.id
    UNION ALL
    SELECT 'users', u.id::TEXT, u.line_no FROM card_users u ANTI JOIN used_cards c ON c.user_id = u.id
    UNION ALL
    SELECT 'codes', m.mcc, m.line_no FROM mcc_codes m ANTI JOIN card_transactions t ON t.mcc = m.mcc
)
SELECT lookup, unused_key, count(*) AS lookup_rows, max(line_no) AS last_line_no
FROM unused
WHERE unused_key IS NOT NULL
GROUP BY lookup, unused_key
