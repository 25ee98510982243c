-- Each user's group: all users that can be reached over shared addresses and emails.
WITH RECURSIVE
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
contacts AS (
    SELECT id, unnest([
        'address ' || nullif(lower(trim(address, ' ')), ''), 'email ' || nullif(lower(trim(email, ' ')), '')
    ]) AS contact
    FROM users WHERE id IS NOT NULL
),
reach AS (
    SELECT id AS user_id, id AS other FROM users WHERE id IS NOT NULL
    UNION
    SELECT r.user_id, b.id FROM reach r JOIN contacts a ON a.id = r.other JOIN contacts b ON b.contact = a.contact
),
members AS (SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id),
held AS (SELECT user_id, count(id) AS card_count FROM cards GROUP BY user_id)
SELECT
    user_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(coalesce(card_count, 0)) OVER (PARTITION BY group_id))::BIGINT AS group_cards
FROM members
LEFT JOIN held USING (user_id)
