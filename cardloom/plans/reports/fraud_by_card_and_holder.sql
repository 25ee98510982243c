-- Fraud by brand, card type and credit band, with every subtotal.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
fused AS (
    SELECT
        t.card_id, l.target, coalesce(c.brand, 'N/A') AS brand, coalesce(c.card_type, 'N/A') AS card_type,
        coalesce((floor(u.credit_score / 100)::BIGINT * 100)::TEXT, 'N/A') AS score_band
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN users u ON u.id = c.user_id
)
SELECT
    grouping(f.brand, f.card_type, f.score_band)::INT AS total_level,
    coalesce(f.brand, 'ALL') AS brand,
    coalesce(f.card_type, 'ALL') AS card_type,
    coalesce(f.score_band, 'ALL') AS score_band,
    count(*) AS row_count,
    count(*) FILTER (target IN ('0', '1')) AS decided_rows,
    count(*) FILTER (target = '1') AS fraud_rows,
    count(DISTINCT card_id) FILTER (target = '1') AS fraud_cards,
    fraud_rows / nullif(decided_rows, 0) AS fraud_rate
FROM fused f
GROUP BY CUBE (f.brand, f.card_type, f.score_band)
HAVING count(*) > 0
