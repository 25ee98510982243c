"""Exact value counts for potentially high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count

from cardloom.operators.joins import find_hot_keys, is_hot_key
from cardloom.operators.sizing import (
    fits_broadcast,
    repartition_by_row_count,
    required_task_count,
)


def value_counts(df: DataFrame, key: str) -> DataFrame:
    """Return each distinct value of ``key``, including null, with its exact count in a ``rows`` column.

    The partition count scales with the input to bound the number of values per task. Hot keys are
    pre-aggregated before the shuffle, as are all keys when cardinality is low.
    """
    values = df.select(key)
    if fits_broadcast(df):
        return _count_by_key(values, key)
    row_count, distinct_count = values.agg(
        count("*"), approx_count_distinct(key)
    ).first()
    if required_task_count(distinct_count) <= 1:
        return _count_by_key(values, key)
    if not (hot_keys := find_hot_keys(df, key)):
        return _count_by_key(repartition_by_row_count(values, row_count, key), key)
    is_hot = is_hot_key(key, hot_keys)
    non_hot_values = repartition_by_row_count(values.filter(~is_hot), row_count, key)
    return _count_by_key(non_hot_values, key).union(
        _count_by_key(values.filter(is_hot), key)
    )


def _count_by_key(values: DataFrame, key: str) -> DataFrame:
    return values.groupBy(key).agg(count("*").alias("rows"))
