"""Parsers for merchant category code (MCC) lists: JSON objects mapping code to description, one file per version.

The public functions take a DataFrame of files with ``file_id`` and ``body`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, posexplode

from cardloom.functions import json_text
from cardloom.functions.shaping import prevent_inlining
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.sources.catalog import CODES


def parse_all_versions(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no``, ``mcc`` and ``mcc_description`` for each code in each valid file."""
    return _extract_codes(get_valid_versions(files))


def parse_latest_version(files: DataFrame) -> DataFrame:
    """Return the code table from the latest file that contains a valid JSON object."""
    return _extract_codes(
        get_valid_versions(files).orderBy(desc("file_id")).limit(1)
    ).select(*CODES.columns)


def get_valid_versions(files: DataFrame) -> DataFrame:
    """Return ``file_id`` and the parsed ``node`` for each file that contains a valid JSON object."""
    parsed_df = files.select(
        "file_id", prevent_inlining(json_text.parse(col("body"))).alias("node")
    )
    return parsed_df.filter(json_text.is_object(col("node")))


def _extract_codes(versions: DataFrame) -> DataFrame:
    entries = versions.select(
        "file_id",
        posexplode(json_text.object_entries(col("node"))).alias("position", "member"),
    )
    codes = entries.select(
        "file_id",
        (col("position").cast("bigint") + 1).alias("line_no"),
        json_text.scalar_text(col("member.key")).alias("mcc"),
        json_text.scalar_text(col("member.value")).alias("mcc_description"),
    )
    return keep_latest_per_key(codes, ["file_id", "mcc"])
