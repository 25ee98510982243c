-- Each transaction with its holder's activity in the hour and the day before it.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1)
SELECT
    t.line_no, c.user_id, t.occurred_at,
    count(*) OVER (holder RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS rows_1h,
    count(*) OVER last_day AS rows_24h,
    coalesce(sum(t.amount) OVER last_day, 0)::DECIMAL(22, 2) AS amount_24h,
    max(t.occurred_at) OVER (holder RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
        AS previous_at
FROM card_transactions t
JOIN cards c ON c.id = t.card_id
WHERE c.user_id IS NOT NULL AND t.occurred_at IS NOT NULL
WINDOW
    holder AS (PARTITION BY c.user_id ORDER BY t.occurred_at),
    last_day AS (
        PARTITION BY c.user_id ORDER BY t.occurred_at
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
