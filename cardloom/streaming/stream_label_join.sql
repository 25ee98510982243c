-- Each timed transaction with every label that follows it within 30 days, or with none.
SELECT t.line_no, t.id, t.occurred_at, t.amount, l.line_no AS label_line_no, l.target, l.labelled_at
FROM card_transactions t
LEFT JOIN (SELECT DISTINCT * FROM fraud_labels) l
    ON l.transaction_id = t.id AND l.labelled_at BETWEEN t.occurred_at AND t.occurred_at + INTERVAL 720 HOURS
WHERE t.occurred_at IS NOT NULL
