"""Deduplication and top-N selection per key. Both operators reduce rows map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from cardloom.functions.text import quoted


def keep_latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: str | Sequence[str] = "line_no",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``order_by``, including its nulls.

    ``order_by`` must not be null, and tied rows must be exact duplicates. ``totals`` are aggregates
    over all rows of a key; they are appended last and replace columns of the same name.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    order_expr = (
        quoted(order_by)
        if isinstance(order_by, str)
        else f"struct({', '.join(map(quoted, order_by))})"
    )
    totals = totals or {}
    value_cols = [
        quoted(name)
        for name in df.columns
        if name not in key_cols and name not in totals
    ]
    latest_exprs = [
        expr(f"max_by({column}, {order_expr}) AS {column}") for column in value_cols
    ]
    return df.groupBy(*map(quoted, key_cols)).agg(
        *latest_exprs, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, ranked from 1 in ``rank_col``.

    Spark pushes rank limits of up to 1,000 down to each input partition, so a group's task
    receives at most ``limit`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
