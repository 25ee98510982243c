-- Each lookup export's key column and how well it works as a key.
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
)
SELECT
    f.file_id, f.kind,
    (coalesce(f.named_key, 1) - 1)::INT AS key_position,
    f.named_key IS NOT NULL AS key_named,
    count(l.line_no) AS line_count,
    count(l.line_no) - count(l.key) AS short_lines,
    count(DISTINCT l.key) AS distinct_keys,
    line_count - short_lines - distinct_keys AS superseded_lines
FROM files f
LEFT JOIN lines l ON l.file_id = f.file_id
WHERE f.kind IN ('cards', 'users', 'labels')
GROUP BY f.file_id, f.kind, f.named_key
