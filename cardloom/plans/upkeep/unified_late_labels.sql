-- The rows whose label is new or different once the labels from May 2025 on are known.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
early_labels AS (
    FROM fraud_labels WHERE labelled_at < TIMESTAMP '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1
)
SELECT
    t.line_no, t.id, if(e.line_no IS NULL, 'added', 'revised') AS change_kind,
    e.target AS old_target, l.target AS new_target
FROM card_transactions t
JOIN labels l ON l.transaction_id = t.id
LEFT JOIN early_labels e ON e.transaction_id = t.id
WHERE e.line_no IS NULL OR e.target IS DISTINCT FROM l.target
