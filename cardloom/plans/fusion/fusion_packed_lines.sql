-- Each raw transaction line with its label and its whole card and user lines.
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
        if(rtrim(line, ',') = '', [], string_split(rtrim(line, ','), ',')) AS fields,
        fields[coalesce(named_key, 1)] AS key
    FROM csv_lines JOIN files USING (file_id)
    WHERE line <> ''
),
winners AS (FROM lines QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY line_no DESC) = 1)
SELECT
    t.line_no, t.file_id, t.line,
    if(l.line_no IS NULL, '0', l.fields[list_position(l.names, 'target')]) AS is_fraud,
    coalesce(replace(c.line, ',', '|'), 'N/A') AS card_info,
    coalesce(replace(u.line, ',', '|'), 'N/A') AS user_info
FROM lines t
LEFT JOIN (FROM winners WHERE kind = 'labels') l ON l.key = t.fields[1]
LEFT JOIN (FROM winners WHERE kind = 'cards') c ON c.key = t.fields[2]
LEFT JOIN (FROM winners WHERE kind = 'users') u ON u.key = c.fields[2]
WHERE t.kind = 'transactions'
