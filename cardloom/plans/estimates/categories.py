"""Approximate aggregations by merchant category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from cardloom.functions.measures import (
    FRAUD_LABEL,
    GENUINE_LABEL,
    TOTAL_LABEL,
    merchant_category,
    payment_month,
)
from cardloom.plans.enrichment import enrich
from cardloom.sinks.files import write_table
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path

# HyperLogLog sketches with 2^13 registers have a standard error of 1.2%.
HLL_LOG_REGISTERS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def approx_distinct_holders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct card and cardholder counts per category, by month and overall (``ALL``).

    The monthly sketches are persisted so that :func:`merge_monthly_sketches` can roll up any month range.
    """
    sources = SourceFolder(spark, source_dir)
    monthly_sketches = (
        enrich(sources[TRANSACTIONS], sources, ["user_id", "mcc_description"])
        .groupBy(merchant_category(), payment_month())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("card_id", HLL_LOG_REGISTERS).alias("cards"),
            hll_sketch_agg("user_id", HLL_LOG_REGISTERS).alias("holders"),
        )
    )
    stored_sketches = write_table(
        monthly_sketches, resolve_output_path(spark, output_dir, "category_reach")
    )
    period_sketches = stored_sketches.withColumn(
        "tx_month", explode(array("tx_month", lit(TOTAL_LABEL)))
    )
    return _estimate_reach(period_sketches, "category", "tx_month")


def merge_monthly_sketches(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct counts per category over a month range, using only the ``category_reach`` table."""
    return _estimate_reach(
        sketches.filter(col("tx_month").between(first_month, last_month)), "category"
    )


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate amount quantiles by category and verdict (fraud, genuine or undecided)."""
    sources = SourceFolder(spark, source_dir)
    target = col("target")
    verdict = (
        when(target == FRAUD_LABEL, "fraud")
        .when(target == GENUINE_LABEL, "genuine")
        .otherwise("undecided")
    )
    quantiles = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        enrich(
            sources[TRANSACTIONS].filter("amount IS NOT NULL"),
            sources,
            ["target", "mcc_description"],
        )
        .groupBy(merchant_category(), verdict.alias("verdict"))
        .agg(
            count("*").alias("row_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def _estimate_reach(sketches: DataFrame, *group_columns: str) -> DataFrame:
    return sketches.groupBy(*group_columns).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("cards")).alias("card_count"),
        hll_sketch_estimate(hll_union_agg("holders")).alias("holder_count"),
    )
