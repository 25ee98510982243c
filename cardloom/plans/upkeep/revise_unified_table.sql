-- A fresh fusion of all rows, compared with the fusion of what was known before June 2025.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
early_labels AS (
    FROM fraud_labels WHERE labelled_at < '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1
),
early_cards AS (
    FROM payment_cards WHERE updated_at < '2025-06-01' QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
),
early_users AS (
    FROM card_users WHERE updated_at < '2025-06-01' QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
),
early_codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no) = 1)
SELECT
    t.* EXCLUDE (was_stored), l.target, l.labelled_at,
    c.user_id, c.brand, c.card_type, c.credit_limit, c.status AS card_status, c.replaces_id,
    c.updated_at AS card_updated_at,
    u.full_name, u.birth_year, u.address, u.city AS user_city, u.email, u.yearly_income, u.credit_score,
    u.updated_at AS user_updated_at,
    m.mcc_description,
    l.line_no IS NOT NULL AS label_found, c.line_no IS NOT NULL AS card_found,
    u.line_no IS NOT NULL AS user_found, m.line_no IS NOT NULL AS mcc_found,
    was_stored AND (l.transaction_id, l.target, l.labelled_at)
        IS DISTINCT FROM (el.transaction_id, el.target, el.labelled_at) AS label_changed,
    was_stored AND (c.id, c.user_id, c.brand, c.card_type, c.credit_limit, c.status, c.replaces_id, c.updated_at)
        IS DISTINCT FROM (ec.id, ec.user_id, ec.brand, ec.card_type, ec.credit_limit, ec.status, ec.replaces_id, ec.updated_at)
        AS card_changed,
    was_stored AND (u.id, u.full_name, u.birth_year, u.address, u.city, u.email, u.yearly_income, u.credit_score, u.updated_at)
        IS DISTINCT FROM
        (eu.id, eu.full_name, eu.birth_year, eu.address, eu.city, eu.email, eu.yearly_income, eu.credit_score, eu.updated_at)
        AS user_changed,
    was_stored AND (m.mcc, m.mcc_description) IS DISTINCT FROM (em.mcc, em.mcc_description) AS mcc_changed,
    CASE
        WHEN NOT was_stored THEN 'inserted'
        WHEN label_changed OR card_changed OR user_changed OR mcc_changed THEN 'revised'
        ELSE 'unchanged'
    END AS change_kind
FROM (SELECT *, delivered_on < '2025-06-01' AS was_stored FROM card_transactions) t
LEFT JOIN labels l ON l.transaction_id = t.id
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
LEFT JOIN early_labels el ON el.transaction_id = t.id
LEFT JOIN early_cards ec ON ec.id = t.card_id
LEFT JOIN early_users eu ON eu.id = ec.user_id
LEFT JOIN early_codes em ON em.mcc = t.mcc
