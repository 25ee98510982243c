"""Current card state, version history and replacement lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from cardloom.operators.graph import trace_roots
from cardloom.operators.joins import keyed_join
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.running import max_before, min_after, running_sum, with_running
from cardloom.plans.enrichment import current_rows
from cardloom.sinks.files import write_table
from cardloom.sources.catalog import CARDS, TRANSACTIONS, USERS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path, stage

CARD_COLUMNS = (
    "card_id",
    "user_id",
    "brand",
    "card_type",
    "credit_limit",
    "status",
    "card_rows",
)
HOLDER_COLUMNS = (
    "full_name",
    "address",
    "city",
    "yearly_income",
    "credit_score",
    "user_rows",
)
VERSIONED_COLUMNS = ("user_id", "credit_limit", "status")


def card_holder_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table of current cards joined to their current holders, one row per card.

    ``card_rows`` and ``user_rows`` are the source row counts for the card and holder before deduplication.
    """
    sources = SourceFolder(spark, source_dir)
    cards = current_rows(sources, CARDS, card_rows=count("*")).withColumnRenamed(
        "id", "card_id"
    )
    holders = current_rows(sources, USERS, user_rows=count("*")).select(
        col("id").alias("user_id"), *HOLDER_COLUMNS
    )
    card_holders = (
        keyed_join(cards, holders, "user_id")
        .fillna({"user_rows": 0})
        .select(*CARD_COLUMNS, *HOLDER_COLUMNS)
    )
    return write_table(
        card_holders, resolve_output_path(spark, output_dir, "card_holders")
    )


def card_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each card's SCD Type 2 history, with contiguous, non-overlapping validity periods.

    A new version starts whenever the holder, credit limit or status changes. ``valid_to`` is exclusive,
    and null for the current version.
    """
    card_updates = SourceFolder(spark, source_dir)[CARDS].select(
        col("id").alias("card_id"),
        col("updated_at").alias("valid_from"),
        "line_no",
        struct(*VERSIONED_COLUMNS).alias("state"),
    )
    version_key = ["card_id", "valid_from"]
    deduplicated_df = keep_latest_per_key(
        card_updates.dropna(subset=version_key), version_key
    )
    previous_update = max_before(struct("valid_from", "state"))
    with_previous_df = with_running(
        deduplicated_df, ["card_id"], ["valid_from"], {"before": previous_update}
    )
    state_changes = with_previous_df.filter(
        ~col("state").eqNullSafe(col("before.state"))
    ).select(*version_key, "state")
    versions = with_running(
        state_changes,
        ["card_id"],
        ["valid_from"],
        {"version_no": running_sum(lit(1)), "valid_to": min_after("valid_from")},
    )
    history = versions.select(
        "card_id",
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
    return write_table(history, resolve_output_path(spark, output_dir, "card_history"))


def card_replacement_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each card's replacement chain to its root, and count transactions across all cards with that root.

    A card whose chain leads to a cycle is flagged as ``looped`` and has null ``root_id`` and ``family_rows``.
    """
    sources = SourceFolder(spark, source_dir)
    cards = current_rows(sources, CARDS).select(
        col("id").alias("node"), col("replaces_id").alias("parent")
    )
    edges = keyed_join(
        cards.filter("parent IS NOT NULL"),
        cards.selectExpr("node AS parent"),
        "parent",
        "left_semi",
    )
    transaction_counts = (
        sources[TRANSACTIONS]
        .groupBy(col("card_id").alias("node"))
        .agg(count("*").alias("own_rows"))
    )
    is_root = col("traced").isNull()
    lineage = (
        cards.join(trace_roots(edges).withColumn("traced", lit(True)), "node", "left")
        .join(transaction_counts, "node", "left")
        .select(
            col("node").alias("card_id"),
            when(is_root, col("node")).otherwise(col("root")).alias("root_id"),
            when(is_root, 0).otherwise(col("hops")).cast("int").alias("hops"),
            (~is_root & col("root").isNull()).alias("looped"),
            coalesce("own_rows", lit(0)).alias("own_rows"),
        )
    )
    lineage = stage(lineage, "cards")
    root_totals = lineage.groupBy("root_id").agg(F.sum("own_rows").alias("family_rows"))
    return keyed_join(lineage, root_totals, "root_id").select(
        *lineage.columns, "family_rows"
    )
