-- Each approved refund with the latest earlier purchase of its card at its merchant, and all refunded on it so far.
WITH
versions AS (FROM card_transactions QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
payments AS (
    FROM versions WHERE status = 'approved' AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND occurred_at IS NOT NULL
),
tied AS (
    SELECT
        r.line_no, r.card_id, r.merchant_id, r.occurred_at, r.amount,
        p.line_no AS purchase_line_no, p.occurred_at AS purchased_at, p.amount AS purchase_amount
    FROM (FROM payments WHERE amount < 0) r
    LEFT JOIN (FROM payments WHERE amount > 0) p
        ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND (p.occurred_at, p.line_no) < (r.occurred_at, r.line_no)
    QUALIFY row_number() OVER (PARTITION BY r.line_no ORDER BY p.occurred_at DESC, p.line_no DESC) = 1
)
SELECT
    *,
    (sum(-amount) OVER (PARTITION BY card_id, merchant_id, purchase_line_no ORDER BY occurred_at, line_no))::DECIMAL(22, 2)
        AS refunded_so_far,
    CASE
        WHEN purchase_line_no IS NULL THEN 'no_purchase'
        WHEN refunded_so_far > purchase_amount THEN 'exceeds_purchase'
        ELSE 'covered'
    END AS outcome
FROM tied
