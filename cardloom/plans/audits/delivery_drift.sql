-- Half the summed differences between each delivery's shares of a column's values and those of the 28 days before.
WITH
cards AS (FROM payment_cards QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
users AS (FROM card_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1),
cells AS (
    SELECT
        t.delivered_on,
        unnest(['channel', 'status', 'city', 'merchant_id', 'brand', 'card_type', 'birth_year', 'mcc_description']) AS column_name,
        unnest([t.channel, t.status, t.city, t.merchant_id::TEXT, c.brand, c.card_type, u.birth_year::TEXT, m.mcc_description]) AS cell
    FROM card_transactions t
    LEFT JOIN cards c ON c.id = t.card_id
    LEFT JOIN users u ON u.id = c.user_id
    LEFT JOIN codes m ON m.mcc = t.mcc
),
sides AS (
    SELECT
        d.delivered_on, column_name,
        count(*) FILTER (c.delivered_on = d.delivered_on) AS now, count(*) FILTER (c.delivered_on < d.delivered_on) AS earlier
    FROM (SELECT DISTINCT delivered_on FROM card_transactions) d
    JOIN cells c ON c.delivered_on BETWEEN d.delivered_on - 28 AND d.delivered_on
    GROUP BY d.delivered_on, column_name, cell
),
sized AS (
    SELECT *, (sum(now) OVER side)::BIGINT AS row_count, (sum(earlier) OVER side)::BIGINT AS baseline_rows
    FROM sides WINDOW side AS (PARTITION BY delivered_on, column_name)
)
SELECT
    delivered_on, column_name, row_count, baseline_rows,
    sum(abs(now / row_count - earlier / nullif(baseline_rows, 0))) / 2 AS distance,
    if(baseline_rows > 0, sum(if(earlier = 0, now, 0)), NULL)::BIGINT AS unseen_rows
FROM sized
GROUP BY delivered_on, column_name, row_count, baseline_rows
