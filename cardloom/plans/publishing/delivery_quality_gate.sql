-- Each delivery's match figures, and whether at least 90% of its rows match a card.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    t.delivered_on,
    count(*) AS row_count,
    count(*) - count(t.id) AS null_ids,
    count(c.line_no) AS card_matches,
    count(u.line_no) AS user_matches,
    count(m.line_no) AS mcc_matches,
    card_matches / row_count AS card_match_rate,
    card_matches * 10 >= row_count * 9 AS published
FROM card_transactions t
LEFT JOIN cards c ON c.id = t.card_id
LEFT JOIN users u ON u.id = c.user_id
LEFT JOIN codes m ON m.mcc = t.mcc
GROUP BY t.delivered_on
