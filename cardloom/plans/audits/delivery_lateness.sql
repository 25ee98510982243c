-- Rows per month of payment and days until delivery, with the share delivered by then.
SELECT
    strftime(occurred_at, '%Y-%m') AS tx_month,
    (delivered_on - occurred_at::DATE)::INTEGER AS days_late,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total,
    sum(count(*)) OVER (PARTITION BY tx_month ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY tx_month) AS share_delivered
FROM card_transactions
WHERE occurred_at IS NOT NULL
GROUP BY tx_month, days_late
