-- Volume and lookup misses per hour once every transaction has arrived.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    date_trunc('hour', t.occurred_at) AS hour_start,
    count(*) AS row_count,
    coalesce(sum(t.amount), 0)::DECIMAL(22, 2) AS amount_total,
    count(*) - count(c.line_no) AS card_misses,
    count(*) - count(u.line_no) AS user_misses,
    count(*) - count(m.line_no) AS mcc_misses
FROM card_transactions t
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
WHERE t.occurred_at IS NOT NULL
GROUP BY hour_start
