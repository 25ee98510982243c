-- The merchants that at least two cards visited in the 30 days before their first fraud.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
visits AS (
    SELECT
        t.card_id, t.merchant_id, t.occurred_at,
        min(t.occurred_at) FILTER (l.target = '1') OVER (PARTITION BY t.card_id) AS first_fraud,
        t.occurred_at < first_fraud AND t.occurred_at >= first_fraud - INTERVAL 720 HOURS AS exposed
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
    WHERE t.card_id IS NOT NULL AND t.occurred_at IS NOT NULL
)
SELECT
    merchant_id,
    count(DISTINCT card_id) FILTER (exposed) AS victim_cards,
    count(DISTINCT card_id) AS card_count,
    victim_cards / card_count AS victim_share,
    min(occurred_at) FILTER (exposed) AS earliest_visit,
    max(occurred_at) FILTER (exposed) AS latest_visit
FROM visits
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING victim_cards >= 2
