"""Deduplicate re-sent transactions in the input stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cardloom.functions.measures import payment_month
from cardloom.operators.joins import prefilter_by_keys
from cardloom.sinks.store import Store
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.storage import resolve_output_path
from cardloom.streaming.inbox import FILES_PER_BATCH, Inbox

CONTENT_COLUMNS = TRANSACTIONS.content


def stream_drop_resent(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate transactions, regardless of how late the duplicates arrive.

    A row that differs in any content column is kept as a correction, and rows with a null id are always
    kept. Duplicates are checked against the output table, so no state accumulates on the executors. The
    output is partitioned by transaction month, and a micro-batch scans only the months it contains.
    """
    store = Store(spark, resolve_output_path(spark, output_dir, "live_distinct"))

    def append_deduplicated(batch_df: DataFrame, tag: str) -> None:
        load = store.begin(tag)
        deduplicated_df = batch_df.filter("id IS NOT NULL").distinct()
        if load.has("rows"):
            months = [
                row.tx_month for row in batch_df.select("tx_month").distinct().collect()
            ]
            existing_df = prefilter_by_keys(
                load.appended("rows").filter(col("tx_month").isin(months)),
                batch_df,
                "id",
            )
            deduplicated_df = _drop_seen_rows(
                deduplicated_df, existing_df.filter("id IS NOT NULL")
            )
        load.publish(
            "rows",
            deduplicated_df.unionByName(batch_df.filter("id IS NULL")),
            "tx_month",
        )
        load.commit()

    inbox = Inbox(source_dir, store, files_per_batch)
    stream_df = inbox.read(TRANSACTIONS).select(*CONTENT_COLUMNS, payment_month())
    store.schemas["rows"] = stream_df.schema
    inbox.run(stream_df, append_deduplicated, every_seconds)
    return store.view().appended("rows").select(*CONTENT_COLUMNS)


def _drop_seen_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``existing_df`` on the content columns, using a struct key for null-safe equality."""
    join_key = struct(*CONTENT_COLUMNS).alias("content")
    return (
        df.select("*", join_key)
        .join(existing_df.select(join_key), "content", "left_anti")
        .drop("content")
    )
