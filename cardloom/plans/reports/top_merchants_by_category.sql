-- The five merchants with the highest approved net amount in each category.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
merchants AS (
    SELECT
        coalesce(m.mcc_description, 'N/A') AS category, t.merchant_id, sum(t.amount)::DECIMAL(22, 2) AS net_amount,
        count(*) AS row_count, count(DISTINCT c.user_id) AS holder_count
    FROM card_transactions t
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN codes m ON m.mcc = t.mcc
    WHERE t.status = 'approved' AND t.merchant_id IS NOT NULL AND t.amount IS NOT NULL
    GROUP BY category, t.merchant_id
)
SELECT
    category, (row_number() OVER (PARTITION BY category ORDER BY net_amount DESC, merchant_id))::INT AS merchant_rank,
    merchant_id, net_amount, row_count, holder_count
FROM merchants
QUALIFY merchant_rank <= 5
