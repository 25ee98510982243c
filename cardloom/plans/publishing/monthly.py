"""Publish the unified dataset as a Parquet table partitioned by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from cardloom.functions.measures import UNKNOWN_MONTH, sum_money, payment_month
from cardloom.operators.sizing import repartition_small_input
from cardloom.plans.enrichment import Sources, unify
from cardloom.sinks.files import replace_partitions, write_table
from cardloom.sources.catalog import LABELS, LINE_NO, SOURCES, TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path

DATASET = "unified_by_month"


def write_all_months(sources: Sources, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with all months of the unified dataset, and return it."""
    unified = unify(repartition_small_input(sources[TRANSACTIONS], LINE_NO), sources)
    return write_table(unified.select("*", payment_month()), path, ["tx_month"])


def rebuild_month(sources: Sources, path: str, month: str) -> DataFrame:
    """Rebuild the partition for ``month`` (e.g. ``2025-03`` or ``unknown``) and return the full table.

    Other partitions are left untouched, as is the target partition if the month has no transactions.
    """
    unified = unify(sources[TRANSACTIONS].filter(_build_month_filter(month)), sources)
    return replace_partitions(unified.select("*", payment_month()), path, ["tx_month"])


def publish_months(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the unified dataset partitioned by month, or rebuild only ``month``, and return the table."""
    sources = SourceFolder(spark, source_dir)
    path = resolve_output_path(spark, output_dir, DATASET)
    return (
        rebuild_month(sources, path, month)
        if month
        else write_all_months(sources, path)
    )


def unified_monthly_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    labelled_month: str = "2025-03",
) -> DataFrame:
    """Write all months without labels, backfill one month with labels, and return the table's monthly totals."""
    sources = SourceFolder(spark, source_dir)
    path = resolve_output_path(spark, output_dir, DATASET)
    write_all_months(
        {
            source: sources.empty(LABELS) if source is LABELS else sources[source]
            for source in SOURCES
        },
        path,
    )
    return (
        rebuild_month(sources, path, labelled_month)
        .groupBy("tx_month")
        .agg(
            count("*").alias("row_count"),
            sum_money().alias("amount_total"),
            count_if("label_found").alias("label_matches"),
            count_if("user_found").alias("user_matches"),
            count_if("mcc_found").alias("mcc_matches"),
        )
    )


def _build_month_filter(month: str) -> Column:
    """Build a timestamp range filter, which allows predicate pushdown unlike comparing the formatted month."""
    occurred_at = col("occurred_at")
    if month == UNKNOWN_MONTH:
        return occurred_at.isNull()
    start = lit(datetime.strptime(month, "%Y-%m").isoformat()).cast("timestamp_ntz")
    return (occurred_at >= start) & (occurred_at < start + expr("INTERVAL 1 MONTH"))
