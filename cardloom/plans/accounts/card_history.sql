-- Each card's versions with their periods of validity.
WITH
moments AS (
    FROM payment_cards WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY line_no DESC) = 1
),
starts AS (
    FROM moments
    WINDOW card AS (PARTITION BY id ORDER BY updated_at)
    QUALIFY row_number() OVER card = 1
        OR (user_id, credit_limit, status) IS DISTINCT FROM lag((user_id, credit_limit, status)) OVER card
)
SELECT
    id AS card_id, (row_number() OVER card)::INT AS version_no, user_id, credit_limit, status,
    updated_at AS valid_from, lead(updated_at) OVER card AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW card AS (PARTITION BY id ORDER BY updated_at)
