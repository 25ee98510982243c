-- The risk of each card and merchant after ten passes; merchants move on odd steps and cards on even ones.
WITH RECURSIVE
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
links AS (
    SELECT t.card_id, t.merchant_id, max(if(l.target = '1', 1, 0))::DOUBLE AS fraud
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
    WHERE t.card_id IS NOT NULL AND t.merchant_id IS NOT NULL
    GROUP BY t.card_id, t.merchant_id
),
arcs AS (
    SELECT 0 AS parity, card_id AS sender, merchant_id AS receiver, fraud FROM links
    UNION ALL
    SELECT 1, merchant_id, card_id, fraud FROM links
),
risks AS (
    SELECT 0 AS step, card_id AS node_id, count(*) AS link_count, max(fraud) AS risk FROM links GROUP BY card_id
    UNION ALL
    SELECT r.step + 1, a.receiver, count(*), if(a.parity = 0, avg(r.risk), 0.15 * max(a.fraud) + 0.85 * avg(r.risk))
    FROM risks r JOIN arcs a ON a.sender = r.node_id AND a.parity = r.step & 1
    WHERE r.step < 20
    GROUP BY r.step, a.parity, a.receiver
)
SELECT if(step = 20, 'card', 'merchant') AS node_kind, node_id, link_count, risk FROM risks WHERE step >= 19
