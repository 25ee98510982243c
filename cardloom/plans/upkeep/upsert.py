"""Upserts that keep one current row per transaction id as the feed resends and corrects transactions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardloom.operators.joins import prefilter_by_keys
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.screens import (
    KeyStats,
    key_stats_aggregates,
    semi_join,
    anti_join,
)
from cardloom.operators.sizing import fits_broadcast
from cardloom.plans.enrichment import Sources, enrich
from cardloom.sinks.store import LOAD, Store
from cardloom.sources.catalog import LINE_NO, TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path, stage

DATASET = "current_transactions"
VERSION_COLUMNS = (
    "id",
    "line_no",
    "card_id",
    "occurred_at",
    "amount",
    "status",
    "delivered_on",
    "mcc",
)
LOOKUP_COLUMNS = ("target", "user_id", "full_name", "mcc_description")

_ROWS_TABLE = "rows"
_MERGED_LINES_TABLE = "merged_lines"
_QUARANTINE_TABLE = "quarantine"
# version_count is cumulative, so any row that replaces a stored row satisfies this predicate.
_HAS_MULTIPLE_VERSIONS = "version_count > 1"


class CurrentTransactions:
    """A table at ``path`` holding the latest version of each transaction, enriched with lookup columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def merge(self, transactions: DataFrame, lookups: Sources) -> None:
        """Upsert transactions by id and quarantine rows with a null id.

        Keeps the version with the latest ``delivered_on``, breaking ties by highest ``line_no``.
        Previously merged lines are skipped, so loads may repeat, overlap or arrive out of order.
        """
        load, id_stats = self.store.begin(), None
        if load.has(_MERGED_LINES_TABLE):
            merged_lines = prefilter_by_keys(
                load.appended(_MERGED_LINES_TABLE).select(LINE_NO),
                transactions,
                LINE_NO,
            )
            observation = Observation()
            transactions = stage(
                anti_join(transactions, merged_lines, LINE_NO).observe(
                    observation, *key_stats_aggregates("id")
                ),
                "new-lines",
            )
            id_stats = KeyStats(**observation.get)
        versions = transactions.filter("id IS NOT NULL").select(
            *VERSION_COLUMNS, lit(1).alias("version_count")
        )
        if load.has(_ROWS_TABLE):
            filter_by_incoming_ids = partial(
                _filter_by_ids, versions.select("id"), id_stats
            )
            stored_df = load.current(
                _ROWS_TABLE,
                "id",
                only=filter_by_incoming_ids,
                may_replace=_HAS_MULTIPLE_VERSIONS,
            )
            versions = versions.unionByName(stored_df.select(*versions.columns))
        latest_df = keep_latest_per_key(
            versions,
            "id",
            ["delivered_on", LINE_NO],
            {"version_count": F.sum("version_count")},
        )

        load.write(
            _ROWS_TABLE, enrich(stage(latest_df, "versions"), lookups, LOOKUP_COLUMNS)
        )
        load.publish(_QUARANTINE_TABLE, transactions.filter("id IS NULL"))
        load.write(_MERGED_LINES_TABLE, transactions.select(LINE_NO))
        load.commit()
        self.store.compact(_ROWS_TABLE, "id")

    def rows(self) -> DataFrame:
        """Return the current row for each id, with the number of versions seen."""
        return (
            self.store.view()
            .current(_ROWS_TABLE, "id", may_replace=_HAS_MULTIPLE_VERSIONS)
            .drop("mcc")
        )

    def quarantined(self) -> DataFrame:
        """Return the transactions quarantined for having a null id."""
        return self.store.view().appended(_QUARANTINE_TABLE).drop(LOAD)


def merge_transactions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the transactions in ``source_dir`` into the current transactions table and return the table."""
    sources = SourceFolder(spark, source_dir, tracked=[TRANSACTIONS])
    table = CurrentTransactions(spark, resolve_output_path(spark, output_dir, DATASET))
    table.merge(sources[TRANSACTIONS], sources)
    return table.rows()


def unified_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 4, 1),
) -> DataFrame:
    """Load the deliveries before ``cutoff``, upsert the later ones, and return one row per id."""
    sources = SourceFolder(spark, source_dir, tracked=[TRANSACTIONS])
    table = CurrentTransactions(spark, resolve_output_path(spark, output_dir, DATASET))
    is_before_cutoff = col("delivered_on") < cutoff
    table.merge(sources[TRANSACTIONS].filter(is_before_cutoff), sources)
    table.merge(sources[TRANSACTIONS].filter(~is_before_cutoff), sources)
    return table.rows()


def _filter_by_ids(
    ids: DataFrame, span: KeyStats | None, stored: DataFrame
) -> DataFrame:
    candidates = prefilter_by_keys(stored, ids, "id")
    return (
        semi_join(candidates, ids.distinct(), "id")
        if fits_broadcast(ids)
        else semi_join(candidates, ids, "id", span)
    )
