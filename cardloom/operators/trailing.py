"""Rolling sums over the time window preceding each row.

Spark recomputes a sliding window frame for every row, which is quadratic for a hot key. Each trailing
total is instead computed as the difference of two running totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from cardloom.operators.joins import find_hot_keys, is_hot_key
from cardloom.operators.running import running_max, running_sum, with_running_in_slices
from cardloom.operators.sizing import with_measured_size

_TICK = "_tick"


class TrailingSum(NamedTuple):
    """A sum of the exact numeric ``column`` over a lookback window of length ``span``, including its start."""

    column: str
    span: timedelta

    @property
    def ticks(self) -> int:
        """The window length in microseconds."""
        return self.span // timedelta(microseconds=1)


def trailing_totals(
    df: DataFrame,
    *,
    row_id: str,
    key: str,
    time: str,
    totals: Mapping[str, TrailingSum],
    previous_as: str,
) -> DataFrame:
    """For each row, compute ``totals`` and the latest timestamp over strictly earlier rows with the same key.

    ``row_id`` must be unique, ``key`` non-null, and ``time`` a non-null ``timestamp_ntz``.
    The result contains these three columns, the totals (0 when there are no values to sum) and
    the previous timestamp in ``previous_as``.
    """
    # Subtraction uses wall-clock time, whereas timestampdiff would apply the session time zone's DST rules.
    epoch_seconds = (col(time) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18,6)"
    )
    epoch_micros = (epoch_seconds * 1_000_000).cast("bigint")
    df = with_measured_size(df, "timeline").withColumn(_TICK, epoch_micros)
    hot_keys = find_hot_keys(df, key)
    output_columns = [row_id, key, time, *totals, previous_as]
    totals_df = _totals_by_window(
        df.filter(~is_hot_key(key, hot_keys)), key, time, totals, previous_as
    ).select(*output_columns)
    if not hot_keys:
        return totals_df
    hot_totals_df = _totals_by_prefix_sums(
        df.filter(is_hot_key(key, hot_keys)), row_id, key, time, totals, previous_as
    )
    return totals_df.unionByName(hot_totals_df.select(*output_columns))


def _totals_by_window(
    df: DataFrame,
    key: str,
    time: str,
    totals: Mapping[str, TrailingSum],
    previous_as: str,
) -> DataFrame:
    """Compute trailing totals with a single shuffle and sort, for keys whose rows fit in one task."""
    window = Window.partitionBy(key).orderBy(_TICK)

    def aggregate_before(lookback_micros: int, aggregate: Column) -> Column:
        return aggregate.over(
            window.rangeBetween(Window.unboundedPreceding, -lookback_micros - 1)
        )

    trailing_sums = {
        name: _difference(
            aggregate_before(0, F.sum(total.column)),
            aggregate_before(total.ticks, F.sum(total.column)),
        )
        for name, total in totals.items()
    }
    return df.withColumns(
        {**trailing_sums, previous_as: aggregate_before(0, F.max(time))}
    )


def _totals_by_prefix_sums(
    df: DataFrame,
    row_id: str,
    key: str,
    time: str,
    totals: Mapping[str, TrailingSum],
    previous_as: str,
) -> DataFrame:
    """Compute trailing totals for hot keys from prefix sums at each row's timestamp and each window start.

    Each row is exploded into one data entry, where ``_back`` is null, and one probe per lookback offset.
    Probes sort before entries with the same timestamp, so they include only strictly earlier rows.
    """
    lookback = col("_back")
    is_entry = col("_is_entry")
    lookbacks = [None, *sorted({0, *(total.ticks for total in totals.values())})]
    timeline_df = df.withColumn("_back", explode(lit(lookbacks))).withColumns(
        {_TICK: col(_TICK) - coalesce(lookback, lit(0)), "_is_entry": lookback.isNull()}
    )
    measures = {
        name: running_sum(when(is_entry, col(total.column)))
        for name, total in totals.items()
    }
    measures[previous_as] = running_max(when(is_entry, col(time)))
    probes_df = with_running_in_slices(
        timeline_df, [key], [_TICK, "_is_entry", row_id], measures
    ).filter(~is_entry)

    def get_running_value(name: str, lookback_micros: int) -> Column:
        return F.max(when(lookback == lookback_micros, col(name)))

    return probes_df.groupBy(row_id, key, time).agg(
        *(
            _difference(
                get_running_value(name, 0), get_running_value(name, total.ticks)
            ).alias(name)
            for name, total in totals.items()
        ),
        get_running_value(previous_as, 0).alias(previous_as),
    )


def _difference(sum_at_end: Column, sum_at_start: Column) -> Column:
    return coalesce(sum_at_end, lit(0)) - coalesce(sum_at_start, lit(0))
