"""Fusion of transactions with full JSON label records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, struct
from pyspark.sql.types import StringType

from cardloom.functions.text import as_integer
from cardloom.operators.counting import value_counts
from cardloom.operators.joins import keyed_join
from cardloom.operators.sizing import repartition_small_input
from cardloom.plans.fusion.run import FusionRun
from cardloom.sources.catalog import LINE_NO, TRANSACTIONS, require_columns
from cardloom.sources.folder import SourceFolder
from cardloom.sources.label_files import build_field_columns


def fusion_label_fields(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files: str = "parallel",
    compression: str = "none",
) -> DataFrame:
    """Join transactions to their JSON labels and write CSV with one column per label field.

    Each match produces a row. If transaction IDs are strings, as in CSV, IDs are compared as strings;
    otherwise a label matches if its ID is the same integer in plain digits. The number of unusable
    files and lines is logged as a warning.

    Returns one row per match and field. Unlabelled transactions appear once, and unmatched labels
    keep their fields, so no data from the review service is lost.
    """
    run = FusionRun(spark, output_dir, files, compression)
    sources = SourceFolder(spark, source_dir)
    transactions = repartition_small_input(sources.as_found(TRANSACTIONS), LINE_NO)
    require_columns(TRANSACTIONS.table, transactions.columns, [TRANSACTIONS.key])
    label_id = col("label_id")
    has_string_ids = isinstance(transactions.schema["id"].dataType, StringType)
    labels = sources.whole_labels().withColumn(
        "id", label_id if has_string_ids else as_integer(label_id)
    )

    fused = keyed_join(
        transactions.select(LINE_NO, "id", struct("*").alias("own")),
        labels,
        "id",
        right_repeats=True,
    )
    run.write(
        fused.select("own.*", *build_field_columns(labels, taken=transactions.columns))
    )

    transaction_ids = value_counts(transactions.filter("id IS NOT NULL"), "id").select(
        "id"
    )
    unmatched_labels = keyed_join(labels, transaction_ids, "id", "left_anti").drop("id")
    exploded_fields = explode_outer("fields").alias("field_name", "field_value")
    combined = fused.drop("own").unionByName(unmatched_labels, allowMissingColumns=True)
    return combined.select(LINE_NO, "id", "file_id", "label_id", exploded_fields)
