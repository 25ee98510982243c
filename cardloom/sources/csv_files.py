"""Readers for CSV files with a header row."""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    row_number,
    size,
    when,
)
from pyspark.sql.types import StructType

from cardloom.functions.csv_text import split_malformed_cells, split_raw_cells, unquote
from cardloom.functions.shaping import prevent_inlining
from cardloom.functions.text import make_unique_names, empty_as_null
from cardloom.operators.joins import keyed_join
from cardloom.sources.catalog import LINE_NO, UnusableSource, require_columns
from cardloom.sources.csv_records import FOLDERS, read_records
from cardloom.storage import stage, stage_with_count

log = logging.getLogger(__name__)

MAX_HEADERS = 1000
# The leading space prevents collisions with header names, which are always trimmed.
_MALFORMED_COLUMN = " faulty"
# RFC 4180 quoting. If unset, charToEscapeQuoteEscaping defaults to NUL, which is then dropped from quoted cells.
QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
# Options shared by readers and writers, with microsecond-precision timestamps.
CSV_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`cardloom.sinks.files.write_csv` using ``schema``.

    Fails on any header or row that does not match the schema.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    required_columns: Collection[str] = (),
    unique_names: Collection[str] = (),
    include_files: Sequence[str] = (),
) -> DataFrame:
    """Parse a CSV file or directory into a staging table of string columns, preserving cell values.

    Header names are lowercased and trimmed, and files are unioned by column name. The second occurrence
    of a name in a header gets the suffix ``_2``. Empty and missing cells become null. A 1-based ``line_no``
    is added unless the files already have one. Stray quotes are read as literal characters and cells
    beyond the header are dropped; a warning reports the number of affected records. Partition directories
    such as ``delivered_on=2025-01-31`` supply columns missing from a file's header.

    Args:
        required_columns: Columns that every header must contain.
        unique_names: Column names that must not be duplicated within a header.
        include_files: Files under ``path`` to read. Defaults to all files.
    """
    records = read_records(spark, path, include_files)
    partition_columns = (
        records.schema[FOLDERS].dataType.names if FOLDERS in records.columns else []
    )
    # The unpartitioned window processes only one row per file.
    first_lines = records.groupBy("file_id").agg(F.min(LINE_NO).alias(LINE_NO))
    first_lines = stage(
        first_lines.select(
            LINE_NO, row_number().over(Window.orderBy(LINE_NO)).alias("headers")
        ),
        "files",
    )
    files = keyed_join(records, first_lines, LINE_NO, "inner", left_hot={})
    files = stage(
        files.selectExpr(
            "file_id", "line AS header", "line_no AS header_line", "headers"
        ),
        "headers",
    )
    headers = _parse_headers(
        files,
        path,
        [name for name in required_columns if name not in partition_columns],
        unique_names,
    )
    column_names = list(
        dict.fromkeys(
            name for names in [*headers.values(), partition_columns] for name in names
        )
    )

    files = files.withColumn(
        "header", array_position(lit(list(headers)), col("header")).cast("int") - 1
    )
    header_index = col("header")
    line = col("line")
    df = keyed_join(records, files, "file_id", "inner").filter("line_no != header_line")
    df = df.withColumn("sound", prevent_inlining(split_raw_cells(line)))
    df = df.withColumn(
        "cells", prevent_inlining(coalesce("sound", split_malformed_cells(line)))
    )
    columns = [
        _extract_cell(name, list(headers.values()), name in partition_columns).alias(
            name
        )
        for name in column_names
    ]
    if LINE_NO not in column_names:
        columns.insert(0, (col(LINE_NO) - col("headers")).alias(LINE_NO))
    is_malformed = col("sound").isNull() | (
        size("cells") > lit([len(names) for names in headers.values()])[header_index]
    )
    staged_df, malformed_count = stage_with_count(
        df.select(*columns, is_malformed.alias(_MALFORMED_COLUMN)),
        "text",
        col(_MALFORMED_COLUMN),
    )
    if malformed_count:
        log.warning(
            "%d records in %s have stray quotes or more cells than their header.",
            malformed_count,
            path,
        )
    return staged_df.drop(_MALFORMED_COLUMN)


def _parse_headers(
    files: DataFrame,
    path: str,
    required_columns: Collection[str],
    unique_names: Collection[str],
) -> dict[str, list[str]]:
    """Validate each distinct header and map it to its column names, in file order."""
    header_rows = (
        files.groupBy("header")
        .agg(F.min("headers").alias("first"))
        .orderBy("first")
        .take(MAX_HEADERS + 1)
    )
    if not 0 < len(header_rows) <= MAX_HEADERS:
        raise UnusableSource(
            f"{path} has no header, or more than {MAX_HEADERS} different ones"
        )
    headers = {}
    for header, _ in header_rows:
        names = [
            cell.strip(" ").lower()
            for cell in next(csv.reader(io.StringIO(header, newline="")))
        ]
        if any(names.count(name) > 1 for name in unique_names):
            raise UnusableSource(f"{path} names a column twice")
        headers[header] = make_unique_names(names)
    line_no_columns = (
        [LINE_NO] if any(LINE_NO in names for names in headers.values()) else []
    )
    for names in headers.values():
        require_columns(
            path, names, dict.fromkeys([*required_columns, *line_no_columns])
        )
    return headers


def _extract_cell(
    name: str, headers: Sequence[Sequence[str]], is_partition_column: bool
) -> Column:
    position = lit([names.index(name) if name in names else -1 for names in headers])[
        col("header")
    ]
    cell = empty_as_null(unquote(get("cells", position)))
    if is_partition_column:
        cell = when(position < 0, col(FOLDERS)[name]).otherwise(cell)
    return cell.cast("bigint") if name == LINE_NO else cell
