"""Enrich streaming transactions with lookup data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from cardloom.functions.measures import sum_money
from cardloom.plans.enrichment import StaticLookups
from cardloom.plans.upkeep.revised_table import RevisedTable
from cardloom.sinks.store import LOAD, Store
from cardloom.sources.catalog import CODES, TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path
from cardloom.streaming.inbox import FILES_PER_BATCH, Inbox, split_by_source

MISS_COUNT_FLAGS = {
    "card_misses": "card_found",
    "user_misses": "user_found",
    "mcc_misses": "mcc_found",
}
FUSED_TRANSACTION_COLUMNS = ("line_no", "id", "card_id", "occurred_at", "amount", "mcc")
FUSED_LOOKUP_COLUMNS = (
    "target",
    "user_id",
    "brand",
    "full_name",
    "credit_score",
    "mcc_description",
)


def stream_fusion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Enrich incoming transactions with static lookups, appending each to the dataset exactly once.

    The folder ``live_unified/rows`` is plain Parquet that any tool can read at any time.
    """
    lookups = StaticLookups(SourceFolder(spark, source_dir), FUSED_LOOKUP_COLUMNS)
    store = Store(spark, resolve_output_path(spark, output_dir, "live_unified"))

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        load = store.begin(tag)
        load.publish("rows", lookups.enrich(batch_df))
        load.commit()

    inbox = Inbox(source_dir, store, files_per_batch)
    inbox.run(
        inbox.read(TRANSACTIONS).select(*FUSED_TRANSACTION_COLUMNS),
        append_batch,
        every_seconds,
    )
    return store.view().appended("rows").drop(LOAD)


def stream_hourly_matches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain transaction volume and lookup miss counts per event-time hour, updated as late rows arrive."""
    lookups = StaticLookups(
        SourceFolder(spark, source_dir), list(MISS_COUNT_FLAGS.values())
    )
    store = Store(spark, resolve_output_path(spark, output_dir, "hourly_matches"))
    hour_start = expr(
        "timestampadd(HOUR, hour(occurred_at), CAST(CAST(occurred_at AS date) AS timestamp_ntz))"
    )

    def upsert_hourly_metrics(batch_df: DataFrame, tag: str) -> None:
        load = store.begin(tag)
        metrics_df = lookups.enrich(batch_df).select(
            hour_start.alias("hour_start"),
            lit(1).alias("row_count"),
            col("amount").alias("amount_total"),
            *(
                (~col(flag)).cast("int").alias(name)
                for name, flag in MISS_COUNT_FLAGS.items()
            ),
            lit(True).alias("is_new"),
        )
        if load.has("hours"):
            metrics_df = metrics_df.unionByName(
                load.current("hours", "hour_start"), allowMissingColumns=True
            )
        hourly_df = metrics_df.groupBy("hour_start").agg(
            F.sum("row_count").alias("row_count"),
            sum_money("amount_total").alias("amount_total"),
            *(F.sum(name).alias(name) for name in MISS_COUNT_FLAGS),
            bool_or("is_new").alias("is_new"),
        )
        load.write("hours", hourly_df.filter("is_new").drop("is_new"))
        load.commit()
        store.compact("hours", "hour_start")

    inbox = Inbox(source_dir, store, files_per_batch)
    stream_df = inbox.read(TRANSACTIONS).filter("occurred_at IS NOT NULL")
    inbox.run(
        stream_df.select("line_no", "card_id", "occurred_at", "amount", "mcc"),
        upsert_hourly_metrics,
        every_seconds,
    )
    return store.view().current("hours", "hour_start")


def stream_unified_upkeep(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally maintain the unified table as transactions, labels, cards and users arrive in any order.

    A transaction is stored on arrival with the lookup data available at that time, and updated when its
    label, card or cardholder arrives or changes.
    """
    table = RevisedTable(
        spark,
        resolve_output_path(spark, output_dir, "live_revised"),
        own_columns=["line_no", "id", "card_id", "amount", "mcc"],
        lookup_columns=[
            "target",
            "user_id",
            "credit_limit",
            "credit_score",
            "mcc_description",
        ],
        fixed={CODES: SourceFolder(spark, source_dir)[CODES]},
    )
    columns_by_source = {
        TRANSACTIONS: table.own_columns,
        **{source: source.columns for source in table.changing},
    }
    inbox = Inbox(source_dir, table.store, files_per_batch)
    inbox.run(
        inbox.read_together(columns_by_source),
        lambda batch_df, tag: table.apply(split_by_source(batch_df), tag),
        every_seconds,
    )
    return table.rows().drop("mcc")
