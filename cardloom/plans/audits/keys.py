"""Audit missing, unused, duplicate and skewed join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, when

from cardloom.functions.measures import sum_money
from cardloom.operators.ranking import top_per_group
from cardloom.plans.enrichment import current_rows, enrich
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    LINE_NO,
    SOURCES,
    TRANSACTIONS,
    USERS,
    Source,
)
from cardloom.sources.folder import SourceFolder


def unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the cards, users and codes referenced by transactions but missing from the lookups.

    Each key is reported with its affected row count, total amount and delivery date range. Transactions
    are aggregated by key before the lookup join.
    """
    sources = SourceFolder(spark, source_dir)

    def aggregate_and_enrich(key: str, *lookup_columns: str) -> DataFrame:
        key_totals = (
            sources[TRANSACTIONS]
            .groupBy(key)
            .agg(
                count("*").alias("rows"),
                F.sum("amount").alias("amount"),
                F.min("delivered_on").alias("first"),
                F.max("delivered_on").alias("last"),
            )
        )
        return enrich(key_totals, sources, lookup_columns, even_keys=True)

    def select_missing_keys(
        df: DataFrame, lookup_name: Column, key: Column
    ) -> DataFrame:
        labeled_df = df.withColumns(
            {"lookup": lookup_name, "missing_key": key.cast("string")}
        )
        return labeled_df.filter("missing_key IS NOT NULL").select(
            "lookup", "missing_key", "rows", "amount", "first", "last"
        )

    has_card = col("card_found")
    missing_cards_and_users = select_missing_keys(
        aggregate_and_enrich("card_id", "user_id", "card_found", "user_found").filter(
            "NOT user_found"
        ),
        when(has_card, USERS.kind).otherwise(CARDS.kind),
        when(has_card, col("user_id")).otherwise(col("card_id")),
    )
    missing_codes = select_missing_keys(
        aggregate_and_enrich("mcc", "mcc_found").filter("NOT mcc_found"),
        lit(CODES.kind),
        col("mcc"),
    )
    return (
        missing_cards_and_users.union(missing_codes)
        .groupBy("lookup", "missing_key")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_money().alias("amount_total"),
            F.min("first").alias("first_delivery"),
            F.max("last").alias("last_delivery"),
        )
    )


def unused_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the labels, cards, users and codes that fusion omits because no transaction references them."""
    sources = SourceFolder(spark, source_dir)
    transactions = sources[TRANSACTIONS]
    used_cards = transactions.select(col("card_id").alias("id")).distinct()
    referenced_keys = {
        LABELS: transactions.select("id"),
        CARDS: used_cards,
        USERS: current_rows(sources, CARDS)
        .join(used_cards, "id", "left_semi")
        .select("user_id"),
        CODES: transactions.select("mcc"),
    }
    return reduce(
        DataFrame.union,
        (
            _find_unused_keys(source, sources[source], keys_df)
            for source, keys_df in referenced_keys.items()
        ),
    )


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in all five sources, distinguishing exact duplicates from conflicting versions."""
    sources = SourceFolder(spark, source_dir)
    return reduce(
        DataFrame.union,
        (_find_duplicate_keys(source, sources[source]) for source in SOURCES),
    )


def join_key_skew(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """Report each join key's ``top`` most frequent values and null count, to check for skew before a large run."""
    sources = SourceFolder(spark, source_dir)
    transactions = sources[TRANSACTIONS]
    row_count = count("*").alias("row_count")
    counts_by_key = {
        name: transactions.groupBy(name).agg(row_count)
        for name in ("id", "card_id", "mcc")
    }
    card_holder_counts = enrich(
        counts_by_key["card_id"], sources, ["user_id"], even_keys=True
    )
    counts_by_key["user_id"] = card_holder_counts.groupBy("user_id").agg(
        F.sum("row_count").alias("row_count")
    )
    value_counts = reduce(
        DataFrame.union,
        (
            df.select(
                lit(name).alias("key_name"),
                col(name).cast("string").alias("key_value"),
                "row_count",
            )
            for name, df in counts_by_key.items()
        ),
    )
    # Rank the null key first so that its count is available in the same pass.
    is_null = col("key_value").isNull()
    order_by = [is_null.desc(), desc("row_count"), asc("key_value")]
    top_values = top_per_group(value_counts, "key_name", order_by, top + 1, "place")
    null_rows = F.max(when(is_null, col("row_count")).otherwise(0)).over(
        Window.partitionBy("key_name")
    )
    ranked_df = top_values.withColumn("null_rows", null_rows).select(
        "key_name",
        (col("place") - (col("null_rows") > 0).cast("int")).alias("key_rank"),
        "key_value",
        "row_count",
        (col("row_count") / transactions.select(count("*")).scalar()).alias(
            "row_share"
        ),
        "null_rows",
    )
    return ranked_df.filter(col("key_rank").between(1, top))


def _find_unused_keys(
    source: Source, df: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    lookup_keys = (
        df.filter(col(source.key).isNotNull())
        .groupBy(source.key)
        .agg(count("*").alias("lookup_rows"), F.max(LINE_NO).alias("last_line_no"))
    )
    return lookup_keys.join(
        referenced_keys.toDF(source.key).distinct(), source.key, "left_anti"
    ).select(
        lit(source.kind).alias("lookup"),
        col(source.key).cast("string").alias("unused_key"),
        "lookup_rows",
        "last_line_no",
    )


def _find_duplicate_keys(source: Source, df: DataFrame) -> DataFrame:
    variants = (
        df.filter(col(source.key).isNotNull())
        .groupBy(*source.content)
        .agg(
            count("*").alias("copies"),
            F.min(LINE_NO).alias("first"),
            F.max(LINE_NO).alias("last"),
        )
    )
    key_stats = variants.groupBy(source.key).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variant_count"),
        (count("*") > 1).alias("conflicting"),
        F.min("first").alias("first_line_no"),
        F.max("last").alias("last_line_no"),
    )
    return key_stats.filter("row_count > 1").select(
        lit(source.table).alias("source_table"),
        col(source.key).cast("string").alias("key_value"),
        *key_stats.columns[1:],
    )
