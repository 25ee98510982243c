"""Lossless casting of a source to its declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, left, lit, when

from cardloom.functions.text import quoted
from cardloom.sources.catalog import LINE_NO, Source, UnusableSource

_MAX_PREVIEW_CHARS = 80


def conform_to_schema(
    df: DataFrame, source: Source, as_text: bool = False
) -> DataFrame:
    """Return the declared columns of ``source``, null if missing, followed by any extra columns of ``df``.

    Casts are validated eagerly, before any job modifies its output. The first value that cannot be
    cast, or would be rounded, raises :class:`UnusableSource`. With ``as_text``, every declared
    column except ``line_no`` is cast to string.
    """
    target_types = {
        name: "string" if as_text and name != LINE_NO else dtype
        for name, dtype in source.columns.items()
    }
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(target_types.items()):
        return df
    cast_errors = [
        _build_cast_error(name, dtype)
        for name, dtype in target_types.items()
        if dtype not in (actual_types.get(name, dtype), "string")
    ]
    if cast_errors:
        invalid_rows = df.select(LINE_NO, coalesce(*cast_errors).alias("fault")).filter(
            "fault IS NOT NULL"
        )
        if first_error := invalid_rows.orderBy(col(LINE_NO).try_cast("bigint")).first():
            raise UnusableSource(
                f"in line {first_error.line_no} of the {source.kind}, {first_error.fault}"
            )
    cast_exprs = [
        f"CAST({name if name in actual_types else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in target_types.items()
    ]
    return df.selectExpr(
        *cast_exprs,
        *(quoted(name) for name in actual_types if name not in target_types),
    )


def _build_cast_error(name: str, dtype: str) -> Column:
    value = col(name)
    cast_value = value.try_cast(dtype)
    is_lossy = value.isNotNull() & cast_value.isNull()
    if dtype.startswith(("decimal", "bigint", "int")):
        is_lossy |= cast_value != value.try_cast("decimal(38,18)")
    preview = left(value.cast("string"), lit(_MAX_PREVIEW_CHARS))
    return when(
        is_lossy, format_string(f"the {name} '%s' does not fit {dtype}", preview)
    )
