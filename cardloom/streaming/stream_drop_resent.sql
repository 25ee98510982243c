-- The different transactions that have an id, and all that have none.
SELECT DISTINCT * EXCLUDE (line_no, delivered_on) FROM card_transactions WHERE id IS NOT NULL
UNION ALL
SELECT * EXCLUDE (line_no, delivered_on) FROM card_transactions WHERE id IS NULL
