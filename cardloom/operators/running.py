"""Skew-resistant running aggregates and row numbers.

A window partitioned by key sorts each key in a single task, which is fine for non-skewed keys. Rows
with hot keys are instead range partitioned into evenly sized, ordered slices. The window is evaluated
within each slice, then merged with the same key's partial aggregates from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cardloom.operators.joins import HotKeys, find_hot_keys, is_hot_key
from cardloom.operators.sizing import with_measured_size, shuffle_partitions
from cardloom.storage import checkpoint

_SLICE = "_slice"
_GROUP = "_group"
# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_BITS = (1 << 33) - 1


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A window aggregate over the rows preceding or following the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    with_current: bool = True
    backwards: bool = False


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum that includes the current row; null until the first non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local_sum, carryover: coalesce(
            local_sum + carryover, local_sum, carryover
        ),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate(value, F.max, greatest)


def max_before(value: Column | str) -> RunningAggregate:
    """Define the maximum over preceding rows, which is the previous value if values are ascending."""
    return RunningAggregate(value, F.max, greatest, with_current=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Define the minimum over following rows, which is the next value if values are ascending."""
    return RunningAggregate(value, F.min, least, with_current=False, backwards=True)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
    known_hot: HotKeys | None = None,
) -> DataFrame:
    """Add a column for each of the ``measures``, partitioned by ``keys`` and sorted ascending by ``order``.

    ``known_hot`` gives the hot values of the first key. When provided, ``rows`` is neither staged nor
    sampled: it is evaluated once, and a second time to isolate the hot keys if there are any.
    """
    if (hot_keys := known_hot) is None:
        rows = with_measured_size(rows, "timeline")
        hot_keys = find_hot_keys(rows, keys[0])
    if not hot_keys:
        return _with_window_aggregates(rows, keys, order, measures)
    is_hot = is_hot_key(keys[0], hot_keys)
    # Range partitioning reads its input twice, first to sample the bounds.
    hot_df = (
        with_measured_size(rows.filter(is_hot), "hot-timeline")
        if known_hot
        else rows.filter(is_hot)
    )
    hot_result_df = with_running_in_slices(hot_df, keys, order, measures)
    return _with_window_aggregates(
        rows.filter(~is_hot), keys, order, measures
    ).unionByName(hot_result_df)


def with_running_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute :func:`with_running` over range-partitioned slices, for rows with known hot keys."""
    sliced_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )
    partitioned_df = sliced_df.repartitionById(shuffle_partitions(rows), _SLICE)
    # Safe to broadcast: at most two rows per slice, regardless of input size.
    carryover_df = broadcast(_compute_slice_carryover(sliced_df, keys, measures))
    merge_exprs = {
        name: measure.merge(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        _with_window_aggregates(partitioned_df, [_SLICE, *keys], order, measures)
        .withColumn(_GROUP, struct(*keys))
        .join(carryover_df, [_SLICE, _GROUP], "left")
        .withColumns(merge_exprs)
        .select(*rows.columns, *measures)
    )


def with_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """Add consecutive row numbers from 1 to sorted ``rows``, preserving partitioning and order."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_BITS)
    indexed_df = checkpoint(
        rows.withColumns({_SLICE: spark_partition_id(), name: position})
    )
    # The unpartitioned window is safe: one row per slice, regardless of input size.
    preceding_row_count = F.sum("count").over(
        _build_window_spec([], [_SLICE], backwards=False, with_current=False)
    )
    offsets_df = (
        indexed_df.groupBy(_SLICE)
        .count()
        .select(_SLICE, coalesce(preceding_row_count, lit(0)).alias("_offset"))
    )
    joined_df = indexed_df.join(broadcast(offsets_df), _SLICE)
    return joined_df.withColumn(name, col("_offset") + col(name) + 1).drop(
        _SLICE, "_offset"
    )


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the ``measures`` using standard window functions, which process each ``keys`` group in one task."""
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(
                _build_window_spec(keys, order, measure.backwards, measure.with_current)
            )
            for name, measure in measures.items()
        }
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, keys: Sequence[str], measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the carryover from other slices for each slice's first and last key, the only ones that can span slices."""
    slice_totals_df = sliced_df.groupBy(_SLICE, *keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    group_totals = struct(struct(*keys).alias(_GROUP), *measures)
    boundary_totals_df = (
        slice_totals_df.groupBy(_SLICE)
        .agg(
            array_distinct(array(F.min(group_totals), F.max(group_totals))).alias(
                "edges"
            )
        )
        .select(_SLICE, inline("edges"))
    )
    carryover_exprs = [
        measure.aggregate(name)
        .over(_build_window_spec([_GROUP], [_SLICE], measure.backwards, False))
        .alias(name)
        for name, measure in measures.items()
    ]
    return boundary_totals_df.select(
        _SLICE, _GROUP, struct(*carryover_exprs).alias("_carried")
    )


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], backwards: bool, with_current: bool
) -> WindowSpec:
    """Build an expanding window. Looking ahead reverses the sort order, since shrinking frames take quadratic time."""
    direction = desc if backwards else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_current else -1
    )
