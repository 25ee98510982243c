"""String helpers for keys, cell values and column names."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, replace, when

# Up to 18 digits always fit in a bigint.
DIGITS_PATTERN = "[0-9]{1,18}"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(names: Iterable[str]) -> list[str]:
    """Replace empty names with ``column_<position>`` and suffix case-insensitive duplicates (``note_2``)."""
    unique_names: dict[str, str] = {}
    for position, name in enumerate(names):
        base_name = name or f"column_{position}"
        candidates = (
            f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
        )
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of the ASCII ``character`` in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def as_integer(text: Column) -> Column:
    """Cast ``text`` to bigint if it consists only of 1 to 18 ASCII digits, otherwise return null."""
    return when(is_full_match(text, DIGITS_PATTERN), text.try_cast("bigint"))


def to_cell_text(value: Column) -> Column:
    """Cast ``value`` to a string for text output, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))


def empty_as_null(text: Column) -> Column:
    """Replace an empty string with null, leaving other values unchanged."""
    return when(text != "", text)


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column of ``df``."""
    dtypes = {quoted(name): dtype for name, dtype in df.dtypes}
    return df.selectExpr(
        *(
            f"if({name} = '', NULL, {name}) AS {name}" if dtype == "string" else name
            for name, dtype in dtypes.items()
        )
    )
