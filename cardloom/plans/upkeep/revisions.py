"""Jobs that apply late-arriving labels and card and cardholder updates to stored enriched rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from cardloom.functions.measures import is_before
from cardloom.operators.screens import anti_join
from cardloom.plans.enrichment import FOUND_FLAGS, COLUMN_SOURCES
from cardloom.plans.upkeep.revised_table import PREVIOUS, RevisedTable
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
from cardloom.storage import resolve_output_path

TRANSACTION_COLUMNS = ("line_no", "id", "card_id", "occurred_at", "amount")
LABEL_COLUMNS = ("target", "label_found")
CARD_COLUMNS = ("user_id", "credit_limit", "card_status")
USER_COLUMNS = ("address", "credit_score")
# The column in each source that records when a row became available.
TIME_COLUMNS = {
    TRANSACTIONS: "delivered_on",
    LABELS: "labelled_at",
    CARDS: "updated_at",
    USERS: "updated_at",
}


def apply_source_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge any sources present in ``source_dir`` into the stored unified table and return the table.

    Run this on each new folder of changes. The table always matches a full recompute over all rows so far.
    """
    sources = SourceFolder(spark, source_dir, optional=SOURCES, tracked=SOURCES)
    path = resolve_output_path(spark, output_dir, "unified_revised")
    table = RevisedTable(spark, path, list(TRANSACTIONS.columns), list(COLUMN_SOURCES))
    table.apply({source: sources[source].select(*source.columns) for source in SOURCES})
    return table.rows()


def revise_unified_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 6, 1),
) -> DataFrame:
    """Build the unified table from rows before ``cutoff``, merge in the rest, and return the table.

    The code list has no timestamps, so the initial load uses each code's first entry. Each ``*_changed`` flag
    indicates whether the merge changed that lookup's values, and ``change_kind`` is ``inserted``, ``revised``
    or ``unchanged``. Use ``apply_source_changes`` for further updates to the same table.
    """
    sources = SourceFolder(spark, source_dir, tracked=SOURCES)
    path = resolve_output_path(spark, output_dir, "unified_revised")
    table = RevisedTable(spark, path, list(TRANSACTIONS.columns), list(COLUMN_SOURCES))
    source_dfs = {
        source: sources[source].withColumn("is_early", is_before(column, cutoff))
        for source, column in TIME_COLUMNS.items()
    }
    first_entries = sources[CODES].groupBy(CODES.key).agg(F.min(LINE_NO).alias("first"))
    source_dfs[CODES] = (
        sources[CODES]
        .join(first_entries, CODES.key)
        .withColumn("is_early", expr("line_no = first"))
    )

    def select_batch(condition: str) -> dict[Source, DataFrame]:
        return {
            source: df.filter(condition).select(*source.columns)
            for source, df in source_dfs.items()
        }

    table.apply(select_batch("is_early"))
    initial_df = table.rows()
    is_update = col(PREVIOUS).isNotNull()
    change_flags = {}
    for source, found_flag in FOUND_FLAGS.items():
        lookup_columns = [
            name
            for name, column_source in COLUMN_SOURCES.items()
            if column_source is source
        ]
        change_flags[found_flag.replace("_found", "_changed")] = (
            is_update & _any_changed(lookup_columns)
        )
    changes_df = table.apply(select_batch("NOT is_early")).select(
        *table.own_columns,
        *table.lookup_columns,
        *(has_changed.alias(name) for name, has_changed in change_flags.items()),
        when(is_update, "revised").otherwise("inserted").alias("change_kind"),
    )
    merged_df = anti_join(initial_df, changes_df, LINE_NO).unionByName(
        changes_df, allowMissingColumns=True
    )
    return merged_df.fillna(
        {**dict.fromkeys(change_flags, False), "change_kind": "unchanged"}
    )


def unified_late_labels(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 5, 1),
) -> DataFrame:
    """Load transactions with labels from before ``cutoff``, merge in the rest, and return the changes.

    ``change_kind`` is ``added`` if the row received its first label, and ``revised`` if its target
    changed.
    """
    sources = SourceFolder(spark, source_dir)
    path = resolve_output_path(spark, output_dir, "labelled_transactions")
    table = RevisedTable(spark, path, TRANSACTION_COLUMNS, LABEL_COLUMNS)
    is_before_cutoff = is_before("labelled_at", cutoff)
    table.apply(
        {
            TRANSACTIONS: sources[TRANSACTIONS],
            LABELS: sources[LABELS].filter(is_before_cutoff),
        }
    )
    old_values = col(PREVIOUS)
    return table.apply({LABELS: sources[LABELS].filter(~is_before_cutoff)}).select(
        "line_no",
        "id",
        when(old_values["label_found"], "revised")
        .otherwise("added")
        .alias("change_kind"),
        old_values["target"].alias("old_target"),
        col("target").alias("new_target"),
    )


def unified_lookup_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 4, 1),
) -> DataFrame:
    """Load transactions with cards and users from before ``cutoff``, merge in the rest, and return the changes.

    Changes propagate through both joins: a reassigned card also picks up its new cardholder's values.
    """
    sources = SourceFolder(spark, source_dir)
    path = resolve_output_path(spark, output_dir, "holder_transactions")
    table = RevisedTable(
        spark, path, TRANSACTION_COLUMNS, (*CARD_COLUMNS, *USER_COLUMNS)
    )
    is_before_cutoff = is_before("updated_at", cutoff)
    initial_lookups = {
        source: sources[source].filter(is_before_cutoff) for source in (CARDS, USERS)
    }
    table.apply({TRANSACTIONS: sources[TRANSACTIONS], **initial_lookups})
    return table.apply(
        {source: sources[source].filter(~is_before_cutoff) for source in (CARDS, USERS)}
    ).select(
        "line_no",
        "card_id",
        col(PREVIOUS)["user_id"].alias("old_user_id"),
        *CARD_COLUMNS,
        *USER_COLUMNS,
        _any_changed(CARD_COLUMNS).alias("card_changed"),
        _any_changed(USER_COLUMNS).alias("user_changed"),
    )


def _any_changed(columns: Sequence[str]) -> Column:
    return ~struct(*(col(PREVIOUS)[name].alias(name) for name in columns)).eqNullSafe(
        struct(*columns)
    )
