-- Each card's last row once every row has arrived.
SELECT id, * EXCLUDE (id), count(*) OVER (PARTITION BY id) AS rows_seen
FROM payment_cards
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
