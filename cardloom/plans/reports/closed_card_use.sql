-- Approved payments whose card was blocked or expired at the time, per card and status.
WITH payments AS (
    SELECT t.card_id, t.occurred_at, t.amount, c.status AS card_status
    FROM card_transactions t JOIN payment_cards c ON c.id = t.card_id AND c.updated_at <= t.occurred_at
    WHERE t.status = 'approved'
    QUALIFY row_number() OVER (PARTITION BY t.line_no ORDER BY c.updated_at DESC, c.line_no DESC) = 1
)
SELECT
    card_id, card_status, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total,
    min(occurred_at) AS first_use, max(occurred_at) AS last_use
FROM payments
WHERE card_status IN ('blocked', 'expired')
GROUP BY card_id, card_status
