"""Readers that load the label and code lookup tables directly from JSON files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, shiftleft

from cardloom.operators.joins import keyed_join
from cardloom.sources import code_files
from cardloom.sources.catalog import LABELS, LINE_NO, UnusableSource
from cardloom.sources.label_files import (
    LabelDocuments,
    build_field_columns,
    parse_documents,
    parse_full_records,
)
from cardloom.sources.large_json import SPLIT_STRATEGIES, read_in_chunks
from cardloom.sources.nested_json import read_nested_in_chunks
from cardloom.sources.text_files import list_files, read_documents, read_lines
from cardloom.storage import stage

log = logging.getLogger(__name__)

LARGE_DOCUMENT_BYTES = 8 * 1024 * 1024

_POSITION_BITS = 40


def read_json_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read labels from a JSON file or folder, with the schema of :func:`build_label_table`.

    Files are read as JSON Lines if ``path`` ends in ``.jsonl``, or if they are not valid documents
    but every line is an object. Unusable files and lines are counted in a warning; if nothing is
    usable, :class:`UnusableSource` is raised. An empty object or array simply yields no labels.
    """
    if path.endswith(".jsonl"):
        return _read_json_lines(spark, path, allow_malformed=True)
    line_no = shiftleft("file_id", _POSITION_BITS) + col("position")
    documents = read_label_documents(spark, path).reported()
    labels = stage(
        documents.whole_labels().select(line_no.alias(LINE_NO), "label_id", "fields"),
        "labels",
    )
    if labels.isEmpty() and not documents.count_of("empty", "nested_map"):
        return _read_json_lines(spark, path, allow_malformed=False)
    return build_label_table(labels)


def build_label_table(labels: DataFrame) -> DataFrame:
    """Return ``line_no`` plus string columns for ``transaction_id``, ``target`` and each extra field."""
    field_columns = build_field_columns(labels, taken=[LINE_NO, LABELS.key])
    return labels.select(LINE_NO, col("label_id").alias(LABELS.key), *field_columns)


def stage_valid_records(lines: DataFrame) -> tuple[DataFrame, int]:
    """Stage the records from :func:`parse_full_records` that have an id.

    Returns the staged records and the number of malformed lines. Skipped lines are counted in a warning.
    """
    observation = Observation()
    metrics = [
        count_if(col("label_id").isNull()).alias("unusable"),
        count_if("malformed").alias("malformed"),
    ]
    records = parse_full_records(lines).observe(observation, *metrics)
    labels = stage(records.filter("label_id IS NOT NULL").drop("malformed"), "labels")
    if observation.get["unusable"]:
        log.warning(
            "Passed over %d label lines that are no record with an id.",
            observation.get["unusable"],
        )
    return labels, observation.get["malformed"]


def read_label_documents(spark: SparkSession, path: str) -> LabelDocuments:
    """Read the label documents from a JSON file or folder.

    Large documents are always read in chunks. Flat ones use the fastest applicable split strategy;
    all others, valid or not, fall back to a slower general-purpose reader.
    """
    files = list_files(spark, path)
    # Safe to collect: only paths, and fewer than Spark already holds on the driver to plan the scan.
    remaining_paths = [
        row.file_path
        for row in files.filter(col("file_size") > LARGE_DOCUMENT_BYTES).collect()
    ]
    chunked_results = []
    for strategy in SPLIT_STRATEGIES:
        if remaining_paths:
            *tables, remaining_paths = read_in_chunks(
                spark, path, remaining_paths, strategy
            )
            chunked_results.append(tables)
    if remaining_paths:
        chunked_results.append(read_nested_in_chunks(spark, path, remaining_paths))
    is_small = col("_metadata.file_size") <= LARGE_DOCUMENT_BYTES
    return LabelDocuments(
        parse_documents(read_documents(spark, path, files, only=is_small)),
        [
            keyed_join(entries, files, "file_path").select(
                "file_id", "position", "key", "value"
            )
            for entries, _ in chunked_results
        ],
        [
            keyed_join(shapes, files, "file_path").select(
                "file_id", "file_name", "shape"
            )
            for _, shapes in chunked_results
        ],
    )


def read_json_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read the code table from a JSON object, or from the latest valid one in a folder."""
    files = read_documents(spark, path)
    if code_files.get_valid_versions(files).isEmpty():
        raise UnusableSource(f"{path} is not a valid JSON object")
    return code_files.parse_latest_version(files)


def _read_json_lines(
    spark: SparkSession, path: str, allow_malformed: bool
) -> DataFrame:
    labels, malformed_count = stage_valid_records(
        read_lines(spark, path).drop("file_id")
    )
    if (malformed_count and not allow_malformed) or labels.isEmpty():
        raise UnusableSource(f"{path} is not valid JSON that holds labels")
    return build_label_table(labels)
