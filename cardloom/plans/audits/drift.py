"""Detect data drift in the transaction feed and lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, unix_date

from cardloom.functions.shaping import explode_variants
from cardloom.operators.joins import keyed_join
from cardloom.operators.sizing import with_measured_size
from cardloom.plans.enrichment import enrich
from cardloom.sources.catalog import LINE_NO, TRANSACTIONS
from cardloom.sources.folder import SourceFolder

OWN_COLUMNS = ("channel", "status", "city", "merchant_id")
LOOKUP_COLUMNS = ("brand", "card_type", "birth_year", "mcc_description")


def delivery_drift(
    spark: SparkSession, source_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Measure distribution drift in each delivery's fused columns against the preceding ``baseline_days`` days.

    ``distance`` is the total variation distance between a column's delivery and baseline distributions: 0 if
    identical, 1 if disjoint. ``unseen_rows`` counts rows whose value is absent from the baseline. Both are
    null without a baseline. Null is treated as a category of its own.
    """
    sources = SourceFolder(spark, source_dir)
    transactions = sources[TRANSACTIONS].select(
        LINE_NO, "delivered_on", "card_id", "mcc", *OWN_COLUMNS
    )

    def count_baseline_rows(*keys: str) -> Column:
        """Sum the counts over the baseline period. Each window partition has only one row per day."""
        baseline_window = (
            Window.partitionBy(*keys)
            .orderBy(unix_date("delivered_on"))
            .rangeBetween(-baseline_days, -1)
        )
        return coalesce(F.sum("count").over(baseline_window), lit(0))

    delivery_counts = transactions.groupBy("delivered_on").count()
    delivery_counts = delivery_counts.select(
        "delivered_on",
        col("count").alias("row_count"),
        count_baseline_rows().alias("baseline_rows"),
    )
    column_values = (
        {"column_name": name, "value": col(name).cast("string")}
        for name in OWN_COLUMNS + LOOKUP_COLUMNS
    )
    value_counts = (
        enrich(transactions, sources, LOOKUP_COLUMNS)
        .select("delivered_on", explode_variants(column_values))
        .groupBy("delivered_on", "column_name", "value")
        .count()
        .withColumn("before", count_baseline_rows("column_name", "value"))
    )
    # Increases and decreases in relative frequency cancel out, so summing the increases gives the full
    # distance using only the values present in the delivery.
    scaled_increase = expr(
        "greatest(double(count) * baseline_rows - double(before) * row_count, 0)"
    )
    return (
        keyed_join(
            value_counts,
            with_measured_size(delivery_counts, "deliveries"),
            "delivered_on",
            "inner",
        )
        .groupBy("delivered_on", "column_name", "row_count", "baseline_rows")
        .agg(
            try_divide(
                F.sum(scaled_increase), expr("double(row_count) * baseline_rows")
            ).alias("distance"),
            expr(
                "if(baseline_rows > 0, sum(if(before = 0, count, 0)), NULL) AS unseen_rows"
            ),
        )
    )
