"""Infer the types of string columns from all of their values in a single pass."""

from __future__ import annotations

import sys
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    length,
    posexplode,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from cardloom.functions.text import DIGITS_PATTERN, is_full_match, quoted

INTEGER_PATTERN = f"-?{DIGITS_PATTERN}"
NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
CELL_COUNTS = ("filled_cells", "integer_cells", "number_cells")


def cell_counts(cell: Column) -> list[Column]:
    """Return aggregate expressions that count non-empty, integer and numeric cells."""
    predicates = (
        cell != "",
        is_full_match(cell, INTEGER_PATTERN),
        is_full_match(cell, NUMBER_PATTERN),
    )
    return [
        count_if(predicate).alias(name)
        for predicate, name in zip(predicates, CELL_COUNTS)
    ]


def inferred_type() -> Column:
    """Return the narrowest type that fits all cells counted by :func:`cell_counts`."""
    non_empty_count, integer_count, numeric_count = map(col, CELL_COUNTS)
    return (
        when(non_empty_count == 0, "string")
        .when(integer_count == non_empty_count, "bigint")
        .when(numeric_count == non_empty_count, "double")
        .otherwise("string")
    )


def with_inferred_types(
    df: DataFrame, exclude_cols: Collection[str] = (), key_cols: Collection[str] = ()
) -> DataFrame:
    """Cast all-numeric string columns, except ``exclude_cols``, to bigint or double.

    No precision is lost. An integer column becomes bigint if all values fit. A column becomes double
    only if no value has more significant digits than a double holds, and never if it is in ``key_cols``.
    """
    string_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude_cols
    ]
    if not string_cols:
        return df
    cell = col("cell")
    significant_digits = length(regexp_replace(cell, r"\A[-0.]++|\.|[eE].*", ""))
    in_double_range = (significant_digits == 0) | F.abs(
        cell.try_cast("double")
    ).between(sys.float_info.min, sys.float_info.max)
    cells_df = df.select(
        posexplode(array(*map(quoted, string_cols))).alias("column_no", "cell")
    ).filter(cell != "")
    type_checks_df = cells_df.groupBy("column_no").agg(
        bool_and(
            is_full_match(cell, "-?[0-9]++") & cell.try_cast("bigint").isNotNull()
        ),
        bool_and(
            is_full_match(cell, NUMBER_PATTERN)
            & (significant_digits <= sys.float_info.dig)
            & in_double_range
        ),
    )
    return df.withColumns(
        {
            string_cols[index]: col(quoted(string_cols[index])).try_cast(
                "bigint" if fits_bigint else "double"
            )
            for index, fits_bigint, fits_double in type_checks_df.take(len(string_cols))
            if fits_bigint or (fits_double and string_cols[index] not in key_cols)
        }
    )
