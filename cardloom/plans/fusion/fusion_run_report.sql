-- Control figures of the unified dataset.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    (SELECT count(*) FROM card_transactions) AS rows_in,
    count(*) AS rows_out,
    count(l.line_no) AS label_matches,
    count(c.line_no) AS card_matches,
    count(u.line_no) AS user_matches,
    count(m.line_no) AS mcc_matches,
    count(*) FILTER (l.line_no IS NOT NULL AND u.line_no IS NOT NULL AND m.line_no IS NOT NULL) AS full_matches,
    coalesce(sum(t.amount), 0)::DECIMAL(22, 2) AS amount_total
FROM card_transactions t
LEFT JOIN labels l ON l.transaction_id = t.id
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
