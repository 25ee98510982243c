"""Incrementally maintain the card lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardloom.plans.enrichment import current_rows
from cardloom.sinks.store import Store
from cardloom.sources.catalog import CARDS
from cardloom.storage import resolve_output_path
from cardloom.streaming.inbox import FILES_PER_BATCH, Inbox


def stream_card_lookup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a lookup table of the latest record for each card, regardless of arrival order.

    A streaming aggregation holds one row of state per card, and each micro-batch upserts only the
    cards it affects.
    """
    store = Store(spark, resolve_output_path(spark, output_dir, "live_cards"))

    def upsert_cards(updates_df: DataFrame, tag: str) -> None:
        load = store.begin(tag)
        load.write(CARDS.kind, updates_df)
        load.commit()
        store.compact(CARDS.kind, CARDS.key)

    inbox = Inbox(source_dir, store, files_per_batch)
    cards_df = current_rows({CARDS: inbox.read(CARDS)}, CARDS, rows_seen=count("*"))
    inbox.run(cards_df, upsert_cards, every_seconds, output_mode="update")
    return store.view().current(CARDS.kind, CARDS.key)
