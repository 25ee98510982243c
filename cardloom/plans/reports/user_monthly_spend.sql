-- Each holder's approved spend and refunds per month.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
statements AS (
    SELECT
        c.user_id, strftime(t.occurred_at, '%Y-%m') AS tx_month, u.yearly_income,
        count(*) AS row_count, count(DISTINCT t.card_id) AS card_count,
        sum(greatest(t.amount, 0))::DECIMAL(22, 2) AS spend, sum(greatest(-t.amount, 0))::DECIMAL(22, 2) AS refunds
    FROM card_transactions t
    JOIN cards c ON c.id = t.card_id
    JOIN users u ON u.id = c.user_id
    WHERE t.status = 'approved' AND t.occurred_at IS NOT NULL AND t.amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (yearly_income),
    (sum(spend - refunds) OVER (PARTITION BY user_id ORDER BY tx_month))::DECIMAL(22, 2) AS running_net,
    CASE WHEN yearly_income > 0 THEN 12 * (spend - refunds) / yearly_income END AS income_share
FROM statements
