"""Ingestion and validation of branch CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    posexplode,
    split,
    struct,
    trim,
    when,
)

from cardloom.functions.csv_text import unquote
from cardloom.functions.measures import sum_counts
from cardloom.functions.shaping import prevent_inlining
from cardloom.functions.text import DIGITS_PATTERN, empty_as_null, is_full_match
from cardloom.operators.inference import CELL_COUNTS, cell_counts, inferred_type
from cardloom.sinks.files import write_table, write_with_quarantine
from cardloom.sources.catalog import CARDS, LABELS, TRANSACTIONS, USERS
from cardloom.sources.exports import (
    find_column_positions,
    is_readable,
    resolve_key_position,
    find_named_key_position,
)
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path

# Data type and required format (regex) for each typed column of a transaction export.
TYPED_CELLS = {
    "id": ("bigint", DIGITS_PATTERN),
    "card_id": ("bigint", DIGITS_PATTERN),
    "occurred_at": (
        "timestamp_ntz",
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    ),
    "amount": ("decimal(12,2)", r"-?[0-9]{1,10}(?:\.[0-9]{1,2})?"),
    "merchant_id": ("bigint", DIGITS_PATTERN),
    "mcc": ("bigint", DIGITS_PATTERN),
}
TRANSACTION_CELLS = (*TYPED_CELLS, "memo")


def csv_read_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read transaction exports with inconsistent headers into one table of string columns.

    Values are unquoted but otherwise unchanged. Empty lines and lines with malformed quoting are skipped.
    """
    exports = SourceFolder(spark, source_dir).exports().of_kind(TRANSACTIONS.kind)
    return (
        exports.parsed(find_column_positions(*TRANSACTION_CELLS))
        .filter(is_readable())
        .select("line_no", "file_id", "cell.*")
    )


def csv_read_typed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the transaction exports into a typed table and quarantine invalid lines.

    Values are never rounded or repaired, and invalid lines do not fail the load. A quarantined line keeps
    its ``raw_text`` and gets a ``reason``: its structural error, or ``bad_<column>`` for the first invalid column.
    """
    exports = SourceFolder(spark, source_dir).exports().of_kind(TRANSACTIONS.kind)
    cell, typed = col("cell"), col("typed")
    typed_columns = [
        when(is_full_match(cell[name], pattern), cell[name].try_cast(data_type)).alias(
            name
        )
        for name, (data_type, pattern) in TYPED_CELLS.items()
    ]
    validation_errors = [
        when((cell[name] != "") & typed[name].isNull(), f"bad_{name}")
        for name in TYPED_CELLS
    ]
    lines = (
        exports.parsed(find_column_positions(*TRANSACTION_CELLS))
        .withColumn(
            "typed",
            prevent_inlining(
                struct(*typed_columns, empty_as_null(cell["memo"]).alias("memo"))
            ),
        )
        .withColumn("reason", coalesce("fault", *validation_errors))
        .withColumn("raw_text", when(col("reason").isNotNull(), col("line")))
        .select("line_no", "file_id", "typed.*", "raw_text", "reason")
    )
    return write_with_quarantine(
        lines, resolve_output_path(spark, output_dir, "branch_transactions")
    ).accepted.drop("raw_text")


def csv_line_faults(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return all malformed export lines, each tagged with the first check it fails.

    ``fault`` is one of ``empty``, ``header`` (a repeated header), ``quoting``, ``short``, ``long`` or
    ``no_key``.
    """
    lines = (
        SourceFolder(spark, source_dir)
        .exports()
        .parsed({"key": resolve_key_position()})
    )
    is_repeated_header = (col("line") == col("header")) & (col("line") != "")
    fault = coalesce(
        when(is_repeated_header, "header"),
        "fault",
        when(col("cell.key") == "", "no_key"),
    )
    malformed_lines = lines.select(
        "line_no", "file_id", "kind", "line", fault.alias("fault")
    ).filter("fault IS NOT NULL")
    return write_table(
        malformed_lines, resolve_output_path(spark, output_dir, "quarantined_lines")
    )


def csv_infer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each export's column types from all of its well-formed lines.

    A single non-numeric value makes the column a string. The counts show how close it is to being numeric.
    """
    exports = SourceFolder(spark, source_dir).exports()
    valid_lines = exports.parsed().filter(
        col("fault").isNull() & (col("line") != col("header"))
    )
    counts = (
        valid_lines.select("file_id", posexplode("cells").alias("column_no", "cell"))
        .groupBy("file_id", "column_no")
        .agg(*cell_counts(unquote(col("cell"))))
    )
    columns = exports.files.filter(col("header") != "").select(
        "file_id", posexplode(split("header", ",")).alias("column_no", "column_name")
    )
    return (
        columns.join(counts, ["file_id", "column_no"], "left")
        .fillna(0, CELL_COUNTS)
        .withColumns(
            {"column_name": trim("column_name"), "inferred_type": inferred_type()}
        )
    )


def csv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locate each lookup export's key column and profile its completeness and uniqueness.

    ``short_lines`` counts lines that end before the key column, and ``superseded_lines`` counts those
    overridden by a later line with the same key. Lines are split on every comma, as in ``fusion_packed_lines``.
    """
    exports = (
        SourceFolder(spark, source_dir)
        .exports()
        .of_kind(CARDS.kind, USERS.kind, LABELS.kind)
    )
    key_counts = (
        exports.split({"key": resolve_key_position()})
        .groupBy("file_id", "cell.key")
        .count()
    )
    has_key = col("key").isNotNull()
    line_count = col("count")
    file_stats = key_counts.groupBy("file_id").agg(
        F.sum(line_count).alias("line_count"),
        sum_counts(when(~has_key, line_count)).alias("short_lines"),
        count("key").alias("distinct_keys"),
        sum_counts(when(has_key, line_count - 1)).alias("superseded_lines"),
    )
    files = exports.files.select(
        "file_id",
        "kind",
        resolve_key_position().alias("key_position"),
        find_named_key_position().isNotNull().alias("key_named"),
    )
    return files.join(file_stats, "file_id", "left").fillna(0)
