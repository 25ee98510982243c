-- Figures per month of a unified table in which only March 2025 has labels.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    coalesce(strftime(t.occurred_at, '%Y-%m'), 'unknown') AS tx_month,
    count(*) AS row_count,
    coalesce(sum(t.amount), 0)::DECIMAL(22, 2) AS amount_total,
    count(l.line_no) FILTER (strftime(t.occurred_at, '%Y-%m') = '2025-03') AS label_matches,
    count(u.line_no) AS user_matches,
    count(m.line_no) AS mcc_matches
FROM card_transactions t
LEFT JOIN labels l ON l.transaction_id = t.id
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
GROUP BY tx_month
