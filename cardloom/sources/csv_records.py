"""Parallel reader for CSV files with multiline records.

Spark's CSV reader assigns a multiline file to a single task, because a split cannot tell whether it
starts inside a quoted cell, and it also rewrites line endings within cells. This module finds record
boundaries from the quotes instead: a multiline record starts on a line that opens a quoted cell and
ends on one that closes it. Only lines within such a span are merged, so a stray quote does not affect
other records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from cardloom.functions.csv_text import (
    closes_quoted_cell,
    has_odd_quotes,
    opens_quoted_cell,
    split_raw_cells,
)
from cardloom.functions.text import quoted
from cardloom.operators.joins import keyed_join
from cardloom.operators.running import (
    running_max,
    min_after,
    running_sum,
    with_row_numbers,
    with_running,
)
from cardloom.operators.screens import prefilter, anti_join
from cardloom.sources.catalog import LINE_NO
from cardloom.sources.text_files import with_line_numbers
from cardloom.storage import is_folder, stage

FOLDERS = "folders"


def read_records(
    spark: SparkSession, path: str, files: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_no``, ``file_id`` and ``line`` for each non-blank record, including headers.

    Records end in LF or CRLF and are numbered consecutively from 1, across files in name order.
    Values of partition directories such as ``delivered_on=2025-01-31`` are returned as strings in the
    ``folders`` struct. If ``files`` is given, only those files under ``path`` are read.
    """
    scan = _scan_lines(spark, path, files)
    if scan.filter(opens_quoted_cell(col("line"))).isEmpty():
        return with_line_numbers(_clean_records(scan), file_id_as="file_id")

    lines = with_line_numbers(scan, file_id_as="file_id")
    file_columns = lines.drop(LINE_NO, "line").columns
    sorted_lines = sort_array(collect_list(struct(LINE_NO, "line")))["line"]
    span_lines = _explode_spans(_find_multiline_spans(lines))
    multiline_records = (
        keyed_join(
            prefilter(lines, span_lines, LINE_NO).passed,
            span_lines,
            LINE_NO,
            "inner",
            left_hot={},
        )
        .groupBy("first", "last", *file_columns)
        .agg(array_join(sorted_lines, "\n").alias("line"))
    )
    multiline_records = stage(
        _clean_records(multiline_records).filter(
            split_raw_cells(col("line")).isNotNull()
        ),
        "long-records",
    )
    single_line_records = _clean_records(
        anti_join(lines, _explode_spans(multiline_records), LINE_NO)
    )
    records = single_line_records.unionByName(
        multiline_records.select(col("first").alias(LINE_NO), *file_columns, "line")
    )
    return with_row_numbers(records.orderBy(LINE_NO), LINE_NO)


def has_records(spark: SparkSession, path: str, files: Sequence[str] = ()) -> bool:
    """Return whether :func:`read_records` would return any record, even just a header."""
    return not _clean_records(_scan_lines(spark, path, files)).isEmpty()


def _scan_lines(spark: SparkSession, path: str, files: Sequence[str]) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if files and is_folder(spark, path):
        reader = reader.option("basePath", path)
    # Spark treats every path as a glob pattern, so escape the special characters.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files] or path
    scan = reader.text(paths)
    if len(scan.columns) == 1:
        return scan.select(col("value").alias("line"))
    partition_values = struct(
        *(col(quoted(name)).alias(name.lower()) for name in scan.columns[1:])
    )
    string_scan = reader.schema(
        ", ".join(f"{quoted(name)} string" for name in scan.columns)
    ).text(paths)
    return string_scan.select(
        col("value").alias("line"), partition_values.alias(FOLDERS)
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each candidate multiline record, of any length.

    Some lines, such as a lone quote, could either open or close a cell. These alternate between
    opening and closing, starting from the most recent unambiguous line.
    """
    line = col("line")
    boundaries = lines.filter(has_odd_quotes(line)).select(
        LINE_NO,
        "file_id",
        opens_quoted_cell(line).alias("opens"),
        closes_quoted_cell(line).alias("closes"),
    )
    running_aggs = {
        "mark": running_sum(lit(1)),
        "next": min_after(struct(LINE_NO, "closes")),
    }
    boundaries = with_running(boundaries, ["file_id"], [LINE_NO], running_aggs)
    unambiguous_boundary = when(expr("NOT (opens AND closes)"), struct("mark", "opens"))
    boundaries = with_running(
        boundaries,
        ["file_id"],
        [LINE_NO],
        {"certain": running_max(unambiguous_boundary)},
    )
    is_opening = expr("(mark - coalesce(certain.mark - int(certain.opens), 0)) % 2 = 1")
    return boundaries.filter(is_opening & col("next.closes")).selectExpr(
        "line_no AS first", "next.line_no AS last"
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    return stage(
        spans.select(
            "first", "last", explode(sequence("first", "last")).alias(LINE_NO)
        ),
        "spanned",
    )


def _clean_records(records: DataFrame) -> DataFrame:
    """Strip each record's trailing CR and drop blank records. Lines are split on LF only, to preserve CRs in cells."""
    line = col("line")
    stripped = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return records.withColumn("line", stripped).filter(trim("line") != "")
