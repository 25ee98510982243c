-- The card months in which the running balance went over the limit.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
balances AS (
    SELECT
        t.line_no, t.card_id, t.occurred_at, strftime(t.occurred_at, '%Y-%m') AS tx_month, c.user_id, c.credit_limit,
        row_number() OVER statement AS position, sum(t.amount) OVER statement AS balance
    FROM card_transactions t
    JOIN cards c ON c.id = t.card_id
    WHERE t.status = 'approved' AND t.occurred_at IS NOT NULL AND t.amount IS NOT NULL
    WINDOW statement AS (PARTITION BY t.card_id, strftime(t.occurred_at, '%Y-%m') ORDER BY t.occurred_at, t.line_no)
)
SELECT
    card_id, tx_month, user_id, credit_limit,
    arg_min(line_no, position) FILTER (balance > credit_limit) AS crossing_line_no,
    arg_min(occurred_at, position) FILTER (balance > credit_limit) AS crossed_at,
    count(*) FILTER (balance > credit_limit) AS rows_over,
    max(balance)::DECIMAL(22, 2) AS peak_balance,
    arg_max(balance, position)::DECIMAL(22, 2) AS closing_balance
FROM balances
GROUP BY card_id, tx_month, user_id, credit_limit
HAVING rows_over > 0
