-- How many cells of each fused column are unmatched, null, empty and filled.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
cells AS (
    SELECT unnest([
        {name: 'id', found: true, value: t.id::TEXT},
        {name: 'card_id', found: true, value: t.card_id::TEXT},
        {name: 'amount', found: true, value: t.amount::TEXT},
        {name: 'mcc', found: true, value: t.mcc::TEXT},
        {name: 'memo', found: true, value: t.memo::TEXT},
        {name: 'target', found: l.line_no IS NOT NULL, value: l.target::TEXT},
        {name: 'user_id', found: c.line_no IS NOT NULL, value: c.user_id::TEXT},
        {name: 'brand', found: c.line_no IS NOT NULL, value: c.brand::TEXT},
        {name: 'credit_limit', found: c.line_no IS NOT NULL, value: c.credit_limit::TEXT},
        {name: 'full_name', found: u.line_no IS NOT NULL, value: u.full_name::TEXT},
        {name: 'address', found: u.line_no IS NOT NULL, value: u.address::TEXT},
        {name: 'credit_score', found: u.line_no IS NOT NULL, value: u.credit_score::TEXT},
        {name: 'mcc_description', found: m.line_no IS NOT NULL, value: m.mcc_description::TEXT}
    ], recursive := true)
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN users u ON u.id = c.user_id
    LEFT JOIN codes m ON m.mcc = t.mcc
),
profiled AS (
    SELECT unnest([
        'id', 'card_id', 'amount', 'mcc', 'memo', 'target', 'user_id', 'brand', 'credit_limit',
        'full_name', 'address', 'credit_score', 'mcc_description'
    ]) AS column_name
)
SELECT
    column_name,
    count(*) FILTER (NOT found) AS unmatched_rows,
    count(*) FILTER (found AND value IS NULL) AS null_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value <> '') AS filled_rows,
    count(DISTINCT value) FILTER (value <> '') AS distinct_values
FROM profiled
LEFT JOIN cells ON name = column_name
GROUP BY column_name
