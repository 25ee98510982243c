-- Each readable transaction line with the cells of its lookups, matched on exact text.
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
readable AS (FROM lines WHERE line <> '' AND well_quoted),
winners AS (FROM readable QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY line_no DESC) = 1),
codes AS (FROM mcc_codes QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY line_no DESC) = 1)
SELECT
    t.line_no,
    t.key AS id,
    t.cells[list_position(t.names, 'card_id')] AS card_id,
    t.cells[list_position(t.names, 'occurred_at')] AS occurred_at,
    t.cells[list_position(t.names, 'amount')] AS amount,
    t.cells[list_position(t.names, 'mcc')] AS mcc,
    l.cells[list_position(l.names, 'target')] AS target,
    c.cells[list_position(c.names, 'user_id')] AS user_id,
    c.cells[list_position(c.names, 'brand')] AS brand,
    u.cells[list_position(u.names, 'full_name')] AS full_name,
    u.cells[list_position(u.names, 'address')] AS address,
    m.mcc_description
FROM readable t
LEFT JOIN (FROM winners WHERE kind = 'labels') l ON l.key = t.key
LEFT JOIN (FROM winners WHERE kind = 'cards') c ON c.key = t.cells[list_position(t.names, 'card_id')]
LEFT JOIN (FROM winners WHERE kind = 'users') u ON u.key = c.cells[list_position(c.names, 'user_id')]
LEFT JOIN codes m ON m.mcc = t.cells[list_position(t.names, 'mcc')]
WHERE t.kind = 'transactions'
