-- The size of the keep-every-match fusion after each lookup, found by building it.
WITH
after_labels AS (SELECT t.* FROM card_transactions t LEFT JOIN fraud_labels l ON l.transaction_id = t.id),
after_cards AS (SELECT t.*, c.user_id FROM after_labels t LEFT JOIN payment_cards c ON c.id = t.card_id),
after_users AS (SELECT t.* FROM after_cards t LEFT JOIN card_users u ON u.id = t.user_id),
after_codes AS (SELECT t.* FROM after_users t LEFT JOIN mcc_codes m ON m.mcc = t.mcc),
steps AS (
    SELECT 0 AS step_no, 'transactions' AS step_name, count(*) AS row_count, sum(amount) AS amount
    FROM card_transactions
    UNION ALL SELECT 1, 'labels', count(*), sum(amount) FROM after_labels
    UNION ALL SELECT 2, 'cards', count(*), sum(amount) FROM after_cards
    UNION ALL SELECT 3, 'users', count(*), sum(amount) FROM after_users
    UNION ALL SELECT 4, 'codes', count(*), sum(amount) FROM after_codes
)
SELECT
    step_no, step_name, row_count,
    coalesce(row_count - lag(row_count) OVER (ORDER BY step_no), 0) AS added_rows,
    coalesce(amount, 0)::DECIMAL(22, 2) AS amount_total
FROM steps
