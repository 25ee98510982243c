"""File-based dataset writers. Each writer creates the output directory and its parents."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardloom.operators.sizing import shuffle_partitions
from cardloom.sources.csv_files import CSV_OPTIONS

# A multiline CSV file is not splittable and is read by a single task, so limit the file size.
CSV_ROWS_PER_FILE = 1_000_000
# Part numbers are padded to five digits; beyond that, file names no longer sort in numeric order.
MAX_ORDERED_PARTS = 100_000
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


class QuarantineSplit(NamedTuple):
    """The accepted and quarantined rows written by a load."""

    accepted: DataFrame
    quarantined: DataFrame


class FileLayout(Enum):
    """How rows are distributed across output files.

    ``PARALLEL`` keeps the existing partitioning and avoids a shuffle. ``ORDERED`` produces files that are
    globally sorted when read in name order. ``SINGLE`` is one sorted file from one task, for small extracts only.
    """

    PARALLEL = "parallel"
    ORDERED = "ordered"
    SINGLE = "single"

    def arrange(self, df: DataFrame, *sort_columns: str) -> DataFrame:
        """Repartition and sort ``df`` as required by this layout."""
        if self is FileLayout.PARALLEL:
            return df
        num_partitions = (
            1
            if self is FileLayout.SINGLE
            else min(shuffle_partitions(df), MAX_ORDERED_PARTS)
        )
        return df.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)


class Compression(Enum):
    """Compression codec for CSV output: uncompressed or gzip (``.csv.gz``)."""

    NONE = "none"
    GZIP = "gzip"


def write_csv(
    df: DataFrame,
    path: str,
    *,
    replace: bool = True,
    layout: FileLayout = FileLayout.PARALLEL,
    compression: Compression = Compression.NONE,
) -> None:
    """Write UTF-8 CSV files with a header and RFC 4180 quoting, preserving values.

    Nulls and empty strings are both written as empty cells.

    Args:
        replace: If false, fail without modifying ``path`` when it already exists.
        layout: The layout already applied to ``df``.
    """
    df.write.options(
        **CSV_OPTIONS,
        compression=compression.value,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE if layout is FileLayout.PARALLEL else 0,
    ).csv(path, mode="overwrite" if replace else "errorifexists", lineSep="\n")


def write_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column verbatim, one file per partition, overwriting existing output.

    Each combination of ``partition_by`` values gets its own directory.
    """
    writer = df.select(*partition_by, "line").write.mode("overwrite")
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).partitionBy(
        *partition_by
    ).text(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored table."""
    return _overwrite(df, path, partition_by, "static")


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full stored table."""
    return _overwrite(df, path, partition_by, "dynamic")


def write_with_quarantine(df: DataFrame, path: str) -> QuarantineSplit:
    """Write rows whose ``reason`` is null to ``verdict=accepted``, the rest to ``verdict=quarantine``.

    Both folders come from one pass and one commit, so each row lands in exactly one of them.
    """
    verdict = when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINE)
    stored_df = write_table(df.withColumn("verdict", verdict), path, ["verdict"])
    return QuarantineSplit(
        stored_df.filter(col("verdict") == ACCEPTED).drop("verdict", "reason"),
        stored_df.filter(col("verdict") == QUARANTINE).drop("verdict"),
    )


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
