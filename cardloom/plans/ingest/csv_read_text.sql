-- The named cells of each readable transaction line.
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
)
SELECT
    line_no,
    file_id,
    cells[list_position(names, 'id')] AS id,
    cells[list_position(names, 'card_id')] AS card_id,
    cells[list_position(names, 'occurred_at')] AS occurred_at,
    cells[list_position(names, 'amount')] AS amount,
    cells[list_position(names, 'merchant_id')] AS merchant_id,
    cells[list_position(names, 'mcc')] AS mcc,
    cells[list_position(names, 'memo')] AS memo
FROM lines
WHERE kind = 'transactions' AND line <> '' AND well_quoted
