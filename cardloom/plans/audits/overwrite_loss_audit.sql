-- What each overwrite does to the values that it meets.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
with_cards AS (SELECT t, c FROM card_transactions t JOIN cards c ON c.id IS NOT DISTINCT FROM t.card_id),
with_users AS (SELECT t, c, u FROM with_cards JOIN users u ON u.id IS NOT DISTINCT FROM c.user_id),
overwrites (lookup, column_name) AS (
    VALUES ('cards', 'id'), ('cards', 'status'), ('users', 'id'), ('users', 'city'), ('users', 'updated_at')
),
changes (lookup, column_name, earlier, later) AS (
    SELECT 'cards', 'id', t.id::TEXT, c.id::TEXT FROM with_cards
    UNION ALL SELECT 'cards', 'status', nullif(t.status, ''), nullif(c.status, '') FROM with_cards
    UNION ALL SELECT 'users', 'id', c.id::TEXT, u.id::TEXT FROM with_users
    UNION ALL SELECT 'users', 'city', nullif(t.city, ''), nullif(u.city, '') FROM with_users
    UNION ALL SELECT 'users', 'updated_at', c.updated_at::TEXT, u.updated_at::TEXT FROM with_users
)
SELECT
    o.lookup, o.column_name,
    count(c.lookup) AS matched_rows,
    count(c.lookup) FILTER (earlier IS NOT DISTINCT FROM later) AS unchanged_rows,
    count(later) FILTER (earlier IS NULL) AS filled_rows,
    count(earlier) FILTER (later IS NULL) AS erased_rows,
    count(*) FILTER (earlier <> later) AS replaced_rows
FROM overwrites o
LEFT JOIN changes c ON c.lookup = o.lookup AND c.column_name = o.column_name
GROUP BY o.lookup, o.column_name
