-- Each faulty export line with the first fault that applies.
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
    line_no, file_id, kind, line,
    CASE
        WHEN line = '' THEN 'empty'
        WHEN line = header THEN 'header'
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(cells) < len(names) THEN 'short'
        WHEN len(cells) > len(names) THEN 'long'
        WHEN key = '' THEN 'no_key'
    END AS fault
FROM lines
WHERE fault IS NOT NULL
