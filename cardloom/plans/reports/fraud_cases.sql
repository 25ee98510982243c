-- Chains of a card's frauds that lie at most 72 hours apart.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
versions AS (FROM card_transactions QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
payments AS (
    SELECT t.*, l.target, l.labelled_at
    FROM versions t LEFT JOIN labels l ON l.transaction_id = t.id
    WHERE t.card_id IS NOT NULL AND t.occurred_at IS NOT NULL
),
frauds AS (
    SELECT *, lag(occurred_at) OVER (PARTITION BY card_id ORDER BY occurred_at, line_no) AS previous
    FROM payments WHERE target = '1'
),
numbered AS (
    SELECT *, sum(if(occurred_at <= previous + INTERVAL 72 HOURS, 0, 1)) OVER (PARTITION BY card_id ORDER BY occurred_at) AS case_no
    FROM frauds
),
cases AS (
    SELECT
        card_id, case_no, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS fraud_count,
        coalesce(sum(amount) FILTER (status = 'approved'), 0)::DECIMAL(22, 2) AS loss, min(labelled_at) AS reported_at
    FROM numbered GROUP BY card_id, case_no
)
SELECT
    k.card_id, case_no::INTEGER AS case_no, c.user_id, started_at, ended_at, fraud_count, loss, reported_at,
    (
        SELECT count(*) FROM payments p
        WHERE p.card_id = k.card_id AND p.occurred_at BETWEEN started_at AND ended_at AND coalesce(p.target, '') NOT IN ('0', '1')
    ) AS undecided_count
FROM cases k LEFT JOIN cards c ON c.id = k.card_id
