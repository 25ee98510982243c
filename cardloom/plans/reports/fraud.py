"""Fraud rate reports. Rates use rows with a known label; unlabelled rows are not assumed to be legitimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    grouping_id,
    lit,
    try_divide,
    when,
)

from cardloom.functions.measures import (
    TOTAL_LABEL,
    merchant_category,
    has_known_label,
    is_fraud,
    sum_money,
    fill_null_with_placeholder,
    payment_month,
)
from cardloom.plans.enrichment import enrich
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder

SCORE_BAND_WIDTH = 100
DIMENSIONS = ("brand", "card_type", "score_band")


def fraud_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report volume, fraud rate and fraud amount per merchant category."""
    sources = SourceFolder(spark, source_dir)
    return (
        enrich(sources[TRANSACTIONS], sources, ["target", "mcc_description"])
        .groupBy(merchant_category())
        .agg(
            F.count("*").alias("row_count"),
            sum_money().alias("amount_total"),
            count_if(has_known_label()).alias("decided_rows"),
            count_if(is_fraud()).alias("fraud_rows"),
            sum_money(when(is_fraud(), col("amount"))).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", try_divide("fraud_rows", "decided_rows"))
    )


def fraud_by_card_and_holder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report fraud by card brand, card type and cardholder credit score band, with all subtotals.

    A rolled-up dimension shows ``ALL`` and sets its bit in ``total_level``. The card determines all
    three dimensions, so rows are pre-aggregated per card and the card counts are additive.
    """
    sources = SourceFolder(spark, source_dir)
    per_card = (
        enrich(sources[TRANSACTIONS], sources, ["target"])
        .groupBy("card_id")
        .agg(
            F.count("*").alias("row_count"),
            count_if(has_known_label()).alias("decided_rows"),
            count_if(is_fraud()).alias("fraud_rows"),
        )
        .withColumn(
            "fraud_cards",
            (col("card_id").isNotNull() & (col("fraud_rows") > 0)).cast("int"),
        )
    )
    score_band = (
        floor(col("credit_score") / SCORE_BAND_WIDTH) * SCORE_BAND_WIDTH
    ).cast("string")
    enriched = (
        enrich(
            per_card, sources, ["brand", "card_type", "credit_score"], even_keys=True
        )
        .withColumn("score_band", score_band)
        .withColumns({name: fill_null_with_placeholder(name) for name in DIMENSIONS})
    )
    count_columns = per_card.drop("card_id").columns
    totals = enriched.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("total_level"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    return totals.select(
        "total_level",
        *(coalesce(name, lit(TOTAL_LABEL)).alias(name) for name in DIMENSIONS),
        *count_columns,
        try_divide("fraud_rows", "decided_rows").alias("fraud_rate"),
    )


def label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly label coverage, label delay, and the fraud rate with and without a non-fraud default.

    The median delay is exact, computed from a histogram with one row per month and delay in days.
    """
    sources = SourceFolder(spark, source_dir)
    delay = col("delay")
    counts = {
        "row_count": F.count("*"),
        "labelled_rows": count_if("label_found"),
        "decided_rows": count_if(has_known_label()),
        "fraud_rows": count_if(is_fraud()),
    }
    histogram = (
        enrich(sources[TRANSACTIONS], sources, ["target", "labelled_at", "label_found"])
        .groupBy(payment_month(), datediff("labelled_at", "occurred_at").alias("delay"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    delay_count = F.sum(when(delay.isNotNull(), col("row_count")))
    month_window = Window.partitionBy("tx_month")
    # Negative while the cumulative count is below half the month's total, and positive above it.
    midpoint_offset = 2 * delay_count.over(
        month_window.orderBy("delay")
    ) - delay_count.over(month_window)
    lower_median = F.min(when(col("past_middle") >= 0, delay))
    upper_median = F.min(when(col("past_middle") > 0, delay))
    return (
        histogram.withColumn("past_middle", midpoint_offset)
        .groupBy("tx_month")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            (F.sum("fraud_rows") / F.sum("row_count")).alias("rate_with_default"),
            try_divide(F.sum("fraud_rows"), F.sum("decided_rows")).alias(
                "rate_decided"
            ),
            ((lower_median + upper_median) / 2).alias("median_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )
