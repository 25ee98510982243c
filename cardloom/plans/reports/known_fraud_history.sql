-- For each payment, the earlier payments of its card and merchant by the verdict that stood at its time.
WITH
payments AS (FROM card_transactions QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
periods AS (
    SELECT
        transaction_id, target, labelled_at,
        lead(labelled_at, 1, 'infinity') OVER (PARTITION BY transaction_id ORDER BY labelled_at, line_no) AS replaced_at
    FROM fraud_labels WHERE labelled_at IS NOT NULL
),
verdicts AS (FROM payments JOIN periods ON transaction_id = id WHERE target IN ('0', '1')),
on_card AS (
    SELECT p.line_no, count(*) AS decided, count(*) FILTER (target = '1') AS frauds
    FROM payments p JOIN verdicts v USING (card_id)
    WHERE v.occurred_at < p.occurred_at AND labelled_at < p.occurred_at AND p.occurred_at <= replaced_at
    GROUP BY p.line_no
),
at_merchant AS (
    SELECT p.line_no, count(*) AS decided, count(*) FILTER (target = '1') AS frauds
    FROM payments p JOIN verdicts v USING (merchant_id)
    WHERE v.occurred_at < p.occurred_at AND labelled_at < p.occurred_at AND p.occurred_at <= replaced_at
    GROUP BY p.line_no
)
SELECT
    line_no, id, card_id, merchant_id, occurred_at,
    coalesce(c.decided, 0) AS card_decided, coalesce(c.frauds, 0) AS card_frauds,
    coalesce(m.decided, 0) AS merchant_decided, coalesce(m.frauds, 0) AS merchant_frauds
FROM payments LEFT JOIN on_card c USING (line_no) LEFT JOIN at_merchant m USING (line_no)
