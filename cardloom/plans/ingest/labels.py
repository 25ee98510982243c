"""Ingestion of label files from the external review service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from cardloom.operators.ranking import keep_latest_per_key
from cardloom.plans.enrichment import current_rows
from cardloom.sinks.files import write_table, write_with_quarantine
from cardloom.sources.catalog import LABELS
from cardloom.sources.folder import SourceFolder
from cardloom.sources.label_files import parse_records
from cardloom.storage import resolve_output_path


def labels_json_read(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON label documents of any supported shape and write them to a single label table.

    Invalid or truncated files are skipped entirely, even if partially readable. The number of unusable
    files is logged.
    """
    labels = SourceFolder(spark, source_dir).label_documents().reported().labels()
    return write_table(
        labels.drop("position"), resolve_output_path(spark, output_dir, "file_labels")
    )


def labels_json_lines_read(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read JSON Lines label files and return each record's parse outcome.

    Valid records are written to a table, and invalid ones are quarantined with their ``raw_text``.
    """
    records = parse_records(SourceFolder(spark, source_dir).label_lines())
    is_invalid = col("outcome") != "ok"
    validated = records.withColumns(
        {
            "raw_text": when(is_invalid, col("line")),
            "reason": when(is_invalid, col("outcome")),
        }
    )
    write_result = write_with_quarantine(
        validated.drop("line"), resolve_output_path(spark, output_dir, "label_records")
    )
    return write_result.accepted.union(write_result.quarantined.drop("reason")).drop(
        "raw_text"
    )


def label_file_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each JSON label document by shape to detect files that would produce no labels.

    The shapes are ``map``, ``nested_map``, ``records``, ``id_records``, ``empty``, ``unusable`` and
    ``invalid``. ``entry_count`` is the number of distinct keys in a map or the length of a list.
    """
    return SourceFolder(spark, source_dir).label_documents().shapes()


def labels_consolidate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the label table and the JSON label documents into one persisted lookup table.

    Each source contributes its latest label per transaction. The table's label takes precedence unless it
    is null. ``agreement`` is one of ``same``, ``conflict``, ``table_only`` or ``file_only``.
    """
    sources = SourceFolder(spark, source_dir)
    table_labels = current_rows(sources, LABELS).select(
        LABELS.key, "line_no", col("target").alias("table_target")
    )
    file_labels = keep_latest_per_key(
        sources.label_documents().labels(), LABELS.key, ["file_id", "position"]
    )
    joined_labels = table_labels.join(
        file_labels.withColumnRenamed("target", "file_target"), LABELS.key, "full"
    )
    agreement = (
        when(col("file_id").isNull(), "table_only")
        .when(col("line_no").isNull(), "file_only")
        .when(col("table_target").eqNullSafe(col("file_target")), "same")
        .otherwise("conflict")
    )
    merged = joined_labels.select(
        LABELS.key,
        "table_target",
        "file_target",
        agreement.alias("agreement"),
        coalesce("table_target", "file_target").alias("target"),
    )
    return write_table(
        merged, resolve_output_path(spark, output_dir, "consolidated_labels")
    )
