-- Each version of a transaction that differs from the one before it.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivered_on, line_no) AS n FROM card_transactions
)
SELECT
    b.line_no, b.id, b.delivered_on, a.line_no AS corrects_line_no,
    concat_ws(
        ',',
        if(a.card_id IS DISTINCT FROM b.card_id, 'card_id', NULL),
        if(a.occurred_at IS DISTINCT FROM b.occurred_at, 'occurred_at', NULL),
        if(a.amount IS DISTINCT FROM b.amount, 'amount', NULL),
        if(a.channel IS DISTINCT FROM b.channel, 'channel', NULL),
        if(a.merchant_id IS DISTINCT FROM b.merchant_id, 'merchant_id', NULL),
        if(a.city IS DISTINCT FROM b.city, 'city', NULL),
        if(a.mcc IS DISTINCT FROM b.mcc, 'mcc', NULL),
        if(a.status IS DISTINCT FROM b.status, 'status', NULL),
        if(a.memo IS DISTINCT FROM b.memo, 'memo', NULL)
    ) AS changed_columns,
    (coalesce(b.amount, 0) - coalesce(a.amount, 0))::DECIMAL(22, 2) AS amount_change
FROM versions a JOIN versions b ON b.id = a.id AND b.n = a.n + 1
WHERE changed_columns != ''
