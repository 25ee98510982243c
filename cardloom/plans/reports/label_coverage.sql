-- How many rows of each month are labelled, and how late.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
fused AS (
    SELECT
        coalesce(strftime(t.occurred_at, '%Y-%m'), 'unknown') AS tx_month, l.line_no AS label, l.target,
        l.labelled_at::DATE - t.occurred_at::DATE AS delay
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
)
SELECT
    tx_month,
    count(*) AS row_count,
    count(label) AS labelled_rows,
    count(*) FILTER (target IN ('0', '1')) AS decided_rows,
    count(*) FILTER (target = '1') AS fraud_rows,
    fraud_rows / row_count AS rate_with_default,
    fraud_rows / nullif(decided_rows, 0) AS rate_decided,
    median(delay)::DOUBLE AS median_delay_days,
    max(delay)::INT AS max_delay_days
FROM fused
GROUP BY tx_month
