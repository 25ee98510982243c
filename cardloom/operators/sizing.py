"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from cardloom.storage import stage

ROWS_PER_TASK = 250_000

_MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, derived from file sizes without running a job.

    The estimate ignores reductions from filters and aggregations, and assumes the worst case for joins.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold >= 0 and estimated_bytes(df) <= threshold


def with_measured_size(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` to get an accurate size for join planning, unless it is already small enough to broadcast.

    Use this for results that are often much smaller than Spark's estimate.
    """
    return df if fits_broadcast(df) else stage(df, label)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def required_task_count(row_count: int) -> int:
    """Return the number of tasks needed to sort or group ``row_count`` rows in memory.

    Spark sizes partitions by compressed bytes, which puts millions of narrow rows into one task.
    """
    return math.ceil(row_count / ROWS_PER_TASK)


def repartition_by_row_count(
    df: DataFrame, row_count: int, *partition_columns: str
) -> DataFrame:
    """Repartition approximately ``row_count`` rows before grouping by high-cardinality ``partition_columns``.

    Input that fits in a single task is returned unchanged.
    """
    task_count = required_task_count(row_count)
    return (
        df.repartition(
            max(task_count, df.sparkSession.sparkContext.defaultParallelism),
            *partition_columns,
        )
        if task_count > 1
        else df
    )


def repartition_small_input(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition an input too small to be scanned by all cores, ahead of expensive per-row work.

    Larger inputs are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    task_count = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    if task_count < 2 or size_bytes >= parallelism * _MIN_FILE_SPLIT_BYTES:
        return df
    return df.repartition(task_count, partition_column)
