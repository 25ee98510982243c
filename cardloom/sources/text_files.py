"""Read text files and record their line order, which Spark does not preserve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from cardloom.functions.text import quoted
from cardloom.operators.joins import keyed_join
from cardloom.operators.sizing import fits_broadcast, with_measured_size
from cardloom.sources.catalog import LINE_NO
from cardloom.storage import stage


def with_line_numbers(scan_df: DataFrame, file_id_as: str | None = None) -> DataFrame:
    """Prepend a 1-based ``line_no`` column to a file scan, consecutive across files in path order.

    The text is parsed once into a columnar staging table, so later passes over it are cheap.
    If set, ``file_id_as`` names an extra column holding the first ``line_no`` of the row's file.
    """
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    staged_df = stage(
        scan_df.select(
            "*", file_split.alias("_split"), monotonically_increasing_id().alias("_row")
        ),
        "text",
    )
    # The windows run over one row per file split, not over the full dataset.
    preceding_splits = Window.orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        staged_df.groupBy("_split")
        .agg(count("*").alias("rows"), F.min("_row").alias("first_row"))
        .withColumn(
            "first_line", coalesce(F.sum("rows").over(preceding_splits), lit(0)) + 1
        )
        .select(
            "_split",
            (col("first_line") - col("first_row")).alias("_offset"),
            F.min("first_line")
            .over(Window.partitionBy("_split.file_path"))
            .alias("_file_id"),
        )
    )
    index_columns = [(col("_row") + col("_offset")).alias(LINE_NO)]
    if file_id_as:
        index_columns.append(col("_file_id").alias(file_id_as))
    numbered_df = keyed_join(
        staged_df, with_measured_size(offsets_df, "offsets"), "_split"
    ).select(*index_columns, *map(quoted, scan_df.columns))
    # Restage small results, since the join's size estimate would prevent them from being broadcast.
    return stage(numbered_df, "text") if fits_broadcast(staged_df) else numbered_df


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Return ``line_no``, ``file_id`` and ``line`` for every line of a file or a folder of files.

    ``file_id`` is the file's first ``line_no``. Lines are split on any standard line ending unless
    ``separator`` is set.
    """
    return with_line_numbers(
        spark.read.text(path, lineSep=separator).toDF("line"), file_id_as="file_id"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files without reading their contents.

    Returns ``file_path``, ``file_name``, ``file_size`` and a ``file_id`` assigned in path order.
    """
    listing_df = spark.read.format("binaryFile").load(path)
    files_df = listing_df.select(
        "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
    )
    return stage(
        files_df.withColumn(
            "file_id", row_number().over(Window.orderBy("file_path")).cast("bigint")
        ),
        "files",
    )


def read_documents(
    spark: SparkSession,
    path: str,
    files_df: DataFrame | None = None,
    only: Column | str = "true",
) -> DataFrame:
    """Read a file or a folder as one row per file, with ``file_id``, ``file_name`` and the full text in ``body``.

    Args:
        files_df: The result of :func:`list_files`, if already computed.
        only: A predicate on ``_metadata``; files that do not match are not opened.
    """
    documents_df = spark.read.text(path, wholetext=True).filter(only)
    documents_df = documents_df.selectExpr("_metadata.file_path", "value AS body")
    numbered_df = keyed_join(
        documents_df,
        list_files(spark, path) if files_df is None else files_df,
        "file_path",
        left_hot={},
    )
    return numbered_df.select("file_id", "file_name", "body")
