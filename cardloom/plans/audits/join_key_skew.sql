-- The 20 heaviest values of each lookup key.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
keys AS (
    SELECT
        unnest(['id', 'card_id', 'mcc', 'user_id']) AS key_name,
        unnest([t.id::TEXT, t.card_id::TEXT, t.mcc, c.user_id::TEXT]) AS key_value
    FROM card_transactions t
    LEFT JOIN cards c ON c.id = t.card_id
),
counts AS (SELECT key_name, key_value, count(*) AS row_count FROM keys GROUP BY ALL)
SELECT
    k.key_name,
    (row_number() OVER (PARTITION BY k.key_name ORDER BY k.row_count DESC, k.key_value))::INT AS key_rank,
    k.key_value, k.row_count,
    k.row_count / (SELECT count(*) FROM card_transactions) AS row_share,
    coalesce(n.row_count, 0) AS null_rows
FROM counts k
LEFT JOIN counts n ON n.key_name = k.key_name AND n.key_value IS NULL
WHERE k.key_value IS NOT NULL
QUALIFY key_rank <= 20
