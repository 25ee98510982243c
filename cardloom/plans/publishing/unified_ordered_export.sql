-- Each fused row as a numbered CSV record.
WITH
labels AS (FROM fraud_labels QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1),
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
fused AS (
    SELECT
        t.line_no,
        [
            t.id::TEXT, t.card_id::TEXT, t.amount::TEXT, t.mcc, t.memo,
            l.target, c.brand, u.full_name, m.mcc_description
        ] AS cells
    FROM card_transactions t
    LEFT JOIN labels l ON l.transaction_id = t.id
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN users u ON u.id = c.user_id
    LEFT JOIN codes m ON m.mcc = t.mcc
)
SELECT
    line_no,
    row_number() OVER (ORDER BY line_no) AS record_no,
    array_to_string([
        if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
        FOR cell IN cells
    ], ',') AS csv_record
FROM fused
