"""Column expressions for parsing and formatting CSV lines.

``from_csv`` silently repairs malformed quoting, does not distinguish empty cells from missing ones
and requires the same header for all rows. These expressions preserve those distinctions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
)

from cardloom.functions.shaping import apply_once
from cardloom.functions.text import to_cell_text, is_full_match, count_occurrences

# Matches one RFC 4180 cell. Possessive quantifiers avoid stack growth and backtracking on long cells.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'


def split_raw_cells(line: Column) -> Column:
    """Split ``line`` into cells, preserving quotes. Return null if it violates RFC 4180 quoting."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"))
    has_valid_quoting = is_full_match(line, f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+")
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quoting, cells)


def split_malformed_cells(line: Column) -> Column:
    """Split a malformed ``line`` like :func:`split_raw_cells`; quotes not enclosing a whole cell are literals."""
    pattern = f'"{_QUOTED_CONTENT_PATTERN}"'
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({pattern}|[^,]*+),"))
    return transform(
        cells,
        lambda cell: when(is_full_match(cell, pattern), cell).otherwise(
            _quote_if_needed(cell)
        ),
    )


def has_odd_quotes(line: Column) -> Column:
    """Return whether ``line`` contains an odd number of double quotes."""
    return count_occurrences(line, '"') % 2 == 1


def opens_quoted_cell(line: Column) -> Column:
    """Return whether ``line`` is a valid start of a record and ends inside a quoted cell."""
    return has_odd_quotes(line) & is_full_match(
        line, f'(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
    )


def closes_quoted_cell(line: Column) -> Column:
    """Return whether ``line`` can close a multiline quoted cell and end its record."""
    return is_full_match(line, rf'{_QUOTED_CONTENT_PATTERN}"(?:,{_CELL_PATTERN})*+\r?')


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_raw_cells` cell and unescape doubled quotes."""
    content = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def plain_fields(line: Column) -> Column:
    """Split ``line`` on every comma, ignoring quoting, and drop trailing empty fields."""
    trimmed = rtrim(line, lit(","))
    return when(trimmed == "", array()).otherwise(split(trimmed, ","))


def normalize_header_names(cells: Column) -> Column:
    """Lowercase and trim header names, and suffix non-empty duplicates (``note``, ``note_2``)."""

    def suffix_duplicates(names: Column) -> Column:
        def add_suffix(name: Column, index: Column) -> Column:
            occurrence = size(
                F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
            )
            return when(
                (occurrence > 1) & (name != ""), concat_ws("_", name, occurrence)
            ).otherwise(name)

        return transform(names, add_suffix)

    return apply_once(
        suffix_duplicates, transform(cells, lambda cell: trim(lower(cell)))
    )


def position_of(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``names``, or null if not found."""
    position = array_position(names, name).cast("int")
    return when(position > 0, position - 1)


def csv_record(values: Iterable[Column]) -> Column:
    """Format ``values`` as a CSV record with no line terminator, quoting only where RFC 4180 requires it."""
    return concat_ws(",", *(_quote_if_needed(to_cell_text(value)) for value in values))


def _quote_if_needed(cell: Column) -> Column:
    quote_char = lit('"')
    quoted_cell = concat(quote_char, replace(cell, quote_char, lit('""')), quote_char)
    return when(cell.rlike(r'[,"\r\n]'), quoted_cell).otherwise(cell)
