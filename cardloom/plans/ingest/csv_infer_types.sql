-- The narrowest type of each export column.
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
headings AS (
    SELECT file_id, string_split(header, ',') AS written, unnest(range(len(names))) AS column_no
    FROM files WHERE header <> ''
),
examined AS (
    SELECT
        h.file_id, column_no::INT AS column_no, trim(written[column_no + 1], ' ') AS column_name,
        cells[column_no + 1] AS cell
    FROM headings h
    LEFT JOIN (FROM lines WHERE line NOT IN ('', header) AND well_quoted AND len(cells) = len(names)) USING (file_id)
)
SELECT
    file_id, column_no, column_name,
    count(*) FILTER (cell <> '') AS filled_cells,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]{1,18}')) AS integer_cells,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS number_cells,
    CASE filled_cells
        WHEN 0 THEN 'string' WHEN integer_cells THEN 'bigint' WHEN number_cells THEN 'double' ELSE 'string'
    END AS inferred_type
FROM examined
GROUP BY file_id, column_no, column_name
