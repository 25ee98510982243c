"""Ingestion of merchant category code (MCC) lists and reconciliation of transaction codes against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, regexp_replace, trim, when

from cardloom.functions.measures import sum_counts
from cardloom.functions.shaping import explode_variants
from cardloom.functions.text import as_integer
from cardloom.operators.joins import keyed_join
from cardloom.plans.enrichment import current_rows, enrich
from cardloom.sources.catalog import CODES, TRANSACTIONS
from cardloom.sources.code_files import parse_all_versions
from cardloom.sources.folder import SourceFolder


def mcc_json_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each valid version of the JSON code list into rows of code and description."""
    return parse_all_versions(SourceFolder(spark, source_dir).code_documents()).select(
        "file_id", "mcc", "mcc_description"
    )


def mcc_key_typing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer each code list's key type (integer or string) and count the transactions it matches.

    Keys are integers only if all of them convert, in which case ``0742`` equals ``742``. Transactions are
    pre-aggregated by code, so they are read once for all versions.
    """
    sources = SourceFolder(spark, source_dir)
    transactions = sources[TRANSACTIONS]
    codes = parse_all_versions(sources.code_documents())
    numeric_mcc = as_integer(col("mcc"))
    key_variants = explode_variants(
        [
            {"key_type": "bigint", "code": numeric_mcc.cast("string")},
            {"key_type": "string", "code": col("mcc")},
        ]
    )
    key_types = codes.groupBy("file_id").agg(
        when(bool_and(numeric_mcc.isNotNull()), "bigint")
        .otherwise("string")
        .alias("key_type")
    )
    reference_codes = (
        codes.select("file_id", key_variants)
        .join(key_types, ["file_id", "key_type"])
        .distinct()
    )
    transaction_counts = (
        transactions.groupBy("mcc")
        .count()
        .select("count", key_variants)
        .groupBy("key_type", "code")
        .agg(F.sum("count").alias("rows"))
    )
    return (
        reference_codes.join(transaction_counts, ["key_type", "code"], "left")
        .groupBy("file_id", "key_type")
        .agg(count("*").alias("code_count"), sum_counts("rows").alias("matched_rows"))
        .withColumn(
            "unmatched_rows",
            transactions.select(count("*")).scalar() - col("matched_rows"),
        )
    )


def mcc_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a reference code for each transaction MCC that fails the lookup only because of formatting.

    Matching ignores surrounding spaces, leading zeros and a trailing ``.0``. The ``outcome`` is
    ``repaired`` if exactly one reference code matches, ``ambiguous`` if several do, and otherwise ``unknown``.
    """
    sources = SourceFolder(spark, source_dir)
    transaction_counts = (
        sources[TRANSACTIONS]
        .filter("mcc IS NOT NULL")
        .groupBy("mcc")
        .agg(count("*").alias("row_count"))
    )
    unmatched_codes = enrich(
        transaction_counts, sources, ["mcc_found"], even_keys=True
    ).filter("NOT mcc_found")
    normalized_mcc = as_integer(regexp_replace(trim("mcc"), r"\.0+\z", ""))
    reference_codes = (
        current_rows(sources, CODES)
        .groupBy(as_integer(col("mcc")).alias("number"))
        .agg(
            count("*").alias("codes"),
            F.min("mcc").alias("code"),
            F.min("mcc_description").alias("description"),
        )
    )
    is_unique_match = col("codes") == 1
    return keyed_join(
        unmatched_codes.withColumn("number", normalized_mcc), reference_codes, "number"
    ).select(
        "mcc",
        "row_count",
        when(is_unique_match, "repaired")
        .when(~is_unique_match, "ambiguous")
        .otherwise("unknown")
        .alias("outcome"),
        when(is_unique_match, col("code")).alias("repaired_mcc"),
        when(is_unique_match, col("description")).alias("mcc_description"),
    )
