-- Volume and fraud per merchant category.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    coalesce(m.mcc_description, 'N/A') AS category,
    count(*) AS row_count,
    coalesce(sum(t.amount), 0)::DECIMAL(22, 2) AS amount_total,
    count(*) FILTER (l.target IN ('0', '1')) AS decided_rows,
    count(*) FILTER (l.target = '1') AS fraud_rows,
    coalesce(sum(t.amount) FILTER (l.target = '1'), 0)::DECIMAL(22, 2) AS fraud_amount,
    fraud_rows / nullif(decided_rows, 0) AS fraud_rate
FROM card_transactions t
LEFT JOIN labels l ON l.transaction_id = t.id
LEFT JOIN codes m ON m.mcc = t.mcc
GROUP BY category
