-- Each card's original, found by walking down from the originals; a card never reached is looped.
WITH RECURSIVE
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
descent AS (
    SELECT c.id, c.id AS root_id, 0 AS hops FROM cards c ANTI JOIN cards parent ON parent.id = c.replaces_id
    UNION ALL
    SELECT c.id, d.root_id, d.hops + 1 FROM descent d JOIN cards c ON c.replaces_id = d.id
),
usage AS (SELECT card_id, count(*) AS row_count FROM card_transactions GROUP BY card_id)
SELECT
    c.id AS card_id, d.root_id, d.hops, d.id IS NULL AS looped, coalesce(row_count, 0) AS own_rows,
    CASE WHEN d.id IS NOT NULL THEN sum(coalesce(row_count, 0)) OVER (PARTITION BY d.root_id) END::BIGINT AS family_rows
FROM cards c
LEFT JOIN descent d ON d.id = c.id
LEFT JOIN usage ON usage.card_id = c.id
WHERE c.id IS NOT NULL
