-- The typed values of each valid transaction line.
WITH
files AS (
    SELECT
        *,
        [lower(trim(name, ' ')) FOR name IN string_split(header, ',')] AS names,
        list_position(names, if(kind = 'labels', 'transaction_id', 'id')) AS named_key
    FROM csv_files
),
lines AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells,
        cells[coalesce(named_key, 1)] AS key
    FROM csv_lines JOIN files USING (file_id)
),
named AS (
    SELECT
        line_no,
        file_id,
        nullif(cells[list_position(names, 'id')], '') AS id,
        nullif(cells[list_position(names, 'card_id')], '') AS card_id,
        nullif(cells[list_position(names, 'occurred_at')], '') AS occurred_at,
        nullif(cells[list_position(names, 'amount')], '') AS amount,
        nullif(cells[list_position(names, 'merchant_id')], '') AS merchant_id,
        nullif(cells[list_position(names, 'mcc')], '') AS mcc,
        nullif(cells[list_position(names, 'memo')], '') AS memo
    FROM lines
    WHERE kind = 'transactions' AND line <> '' AND well_quoted AND len(cells) = len(names)
)
SELECT
    line_no, file_id, id::BIGINT AS id, card_id::BIGINT AS card_id, occurred_at::TIMESTAMP AS occurred_at,
    amount::DECIMAL(12, 2) AS amount, merchant_id::BIGINT AS merchant_id, mcc::BIGINT AS mcc, memo
FROM named
WHERE regexp_full_match(coalesce(COLUMNS(['id', 'card_id', 'merchant_id', 'mcc']), '0'), '[0-9]{1,18}')
    AND regexp_full_match(coalesce(amount, '0'), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
    AND strftime(try_cast(occurred_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM occurred_at
