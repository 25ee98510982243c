"""An incrementally maintained enriched table that matches a full recompute as its lookups change."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from cardloom.operators.fusion import fuse
from cardloom.operators.joins import keyed_join, prefilter_by_keys
from cardloom.operators.lookups import Lookup
from cardloom.operators.screens import prefilter_any, anti_join
from cardloom.plans.enrichment import (
    PROBE_COLUMNS,
    current_rows,
    enrich,
    get_required_lookups,
)
from cardloom.sinks.store import LOAD, Load, Store
from cardloom.sources.catalog import CARDS, LINE_NO, TRANSACTIONS, USERS, Source
from cardloom.storage import stage

PREVIOUS = "previous"
# Max changed keys to push down as equality filters. Larger sets use at most roughly this many ranges.
MAX_PUSHDOWN_KEYS = 100

_ROWS_TABLE = "rows"


class RevisedTable:
    """A table with one enriched row per transaction line, stored with the lookup rows seen so far.

    When cards can change, each load is sorted by ``card_id`` and changed cardholders are mapped to
    their cards, so an update can skip files that hold only unaffected cards.

    Args:
        own_columns: Transaction columns to store. Must include ``line_no`` and the lookup join keys.
        lookup_columns: Enriched columns to keep up to date, as named by :func:`enrich`.
        fixed: Static lookups, which are complete from the start and do not need to be stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        own_columns: Sequence[str],
        lookup_columns: Sequence[str],
        fixed: Mapping[Source, DataFrame] | None = None,
    ) -> None:
        self.store = Store(spark, path)
        self.own_columns = own_columns
        self.lookup_columns = lookup_columns
        self.fixed = fixed or {}
        self.changing = [
            source
            for source in get_required_lookups(lookup_columns)
            if source not in self.fixed
        ]

    def apply(self, batch: Mapping[Source, DataFrame], tag: str = "load") -> DataFrame:
        """Apply a batch of new rows from any sources as one load and return the rows written.

        Incoming transactions are enriched with the current lookups and upserted by ``line_no``.
        Other stored rows that reference a changed key are re-enriched and written only if a
        value differs, with the old values in the ``previous`` struct.

        Duplicate or superseded lookup rows have no effect. The first batch must include the
        transactions and all non-static lookups, even if some are still empty.
        """
        load = self.store.begin(tag)
        batch_sources = [source for source in self.changing if source in batch]
        changed_keys = {
            source: self._store_winners(load, source, batch) for source in batch_sources
        }
        pending_dfs = (
            [self._stale_rows(load, changed_keys)] if load.has(_ROWS_TABLE) else []
        )
        if TRANSACTIONS in batch:
            new_df = batch[TRANSACTIONS].select(
                *self.own_columns, lit(None).alias(PREVIOUS)
            )
            pending_dfs = [
                anti_join(stale_df, new_df, LINE_NO) for stale_df in pending_dfs
            ]
            pending_dfs.append(new_df)

        lookups = {
            **self.fixed,
            **{
                source: load.appended(source.kind).drop(LOAD)
                for source in self.changing
            },
        }
        sort_columns = ("card_id", LINE_NO) if CARDS in self.changing else ()
        enriched_df = enrich(
            reduce(DataFrame.unionByName, pending_dfs),
            lookups,
            self.lookup_columns,
            ranged_by=sort_columns,
        )
        new_values = struct(*self.lookup_columns)
        old_values = col(PREVIOUS).cast(enriched_df.select(new_values).dtypes[0][1])
        changes_df = enriched_df.filter(~old_values.eqNullSafe(new_values))
        changes_df = changes_df.select(
            *self.own_columns, *self.lookup_columns, old_values.alias(PREVIOUS)
        )
        written_df = load.write(
            _ROWS_TABLE,
            (
                changes_df.sortWithinPartitions(*sort_columns)
                if sort_columns
                else changes_df
            ),
        )
        load.commit()

        self.store.compact(_ROWS_TABLE, LINE_NO)
        for source in changed_keys:
            self.store.compact(source.kind, source.key)
        return written_df

    def rows(self) -> DataFrame:
        """Return the current row for each transaction line."""
        return self.store.view().current(_ROWS_TABLE, LINE_NO).drop(PREVIOUS)

    def _stale_rows(
        self, load: Load, changed_keys: Mapping[Source, DataFrame]
    ) -> DataFrame:
        """Return stored rows that reference ``changed_keys``, with their lookup values in ``previous``.

        The result may include false positives. Re-enriching those changes nothing, so they are not written.
        """
        changed_keys = dict(changed_keys)
        if USERS in changed_keys:
            user_ids = changed_keys.pop(USERS).toDF("user_id")
            card_ids = keyed_join(
                load.appended(CARDS.kind), user_ids, "user_id", "left_semi"
            ).select(CARDS.key)
            changed_keys[CARDS] = stage(
                card_ids.union(changed_keys.get(CARDS, card_ids.limit(0))).distinct(),
                "changed-cards",
            )
        keys_by_column, pushdown_filter = {}, lit(False)
        for source, keys in changed_keys.items():
            join_key = PROBE_COLUMNS[source]
            if (key_filter := _build_pushdown_filter(join_key, keys)) is not None:
                keys_by_column[join_key] = keys.toDF(join_key)
                pushdown_filter |= key_filter
        versions = load.appended(_ROWS_TABLE).drop(PREVIOUS)
        stale_df = stage(
            prefilter_any(versions.filter(pushdown_filter), keys_by_column), "stale"
        )

        if delta_loads := load.layers(_ROWS_TABLE)[1:]:
            # A later load may have updated the line or replaced it with a transaction that has different keys.
            delta_lines = prefilter_by_keys(
                load.read(_ROWS_TABLE, delta_loads).select(LINE_NO, LOAD),
                stale_df,
                LINE_NO,
            )
            latest_loads = delta_lines.groupBy(LINE_NO).agg(F.max(LOAD).alias("newest"))
            stale_df = stage(
                keyed_join(stale_df, latest_loads, LINE_NO, left_hot={}).filter(
                    "load >= coalesce(newest, 0)"
                ),
                "stale",
            )
        return stale_df.select(
            *self.own_columns, struct(*self.lookup_columns).alias(PREVIOUS)
        )

    @staticmethod
    def _store_winners(
        load: Load, source: Source, batch: Mapping[Source, DataFrame]
    ) -> DataFrame:
        """Write the incoming ``source`` rows that are now the latest for their key, and return those keys."""
        latest_df = current_rows(batch, source)
        if load.has(source.kind):
            stored_lookup = Lookup(
                "stored",
                load.appended(source.kind),
                source.key,
                source.key,
                columns={LINE_NO: "rival"},
            )
            joined_df = fuse(latest_df, [stored_lookup], even_keys=True)
            latest_df = joined_df.filter(
                col("rival").isNull() | (col(LINE_NO) > col("rival"))
            ).drop("rival")
        return load.write(source.kind, latest_df).select(source.key)


def _build_pushdown_filter(column: str, keys: DataFrame) -> Column | None:
    """Build a predicate covering all ``keys`` that Parquet can check against its statistics, or None if empty."""
    key_values = [key for key, in keys.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return reduce(
            operator.or_,
            (
                col(column).between(*bounds)
                for bounds in _get_covering_ranges(keys.toDF("key"))
            ),
        )
    # Use equality filters because Parquet pushdown would collapse an IN list to its min/max range.
    return (
        reduce(operator.or_, (col(column) == key for key in key_values))
        if key_values
        else None
    )


def _get_covering_ranges(keys: DataFrame) -> list[Sequence]:
    """Return inclusive ranges covering every ``key``, excluding large gaps between integer keys."""
    min_max_aggs = F.min("key"), F.max("key")
    min_key, max_key = keys.agg(*min_max_aggs).first()
    if not isinstance(min_key, int):
        return [(min_key, max_key)]
    bucket_width = (max_key - min_key) // MAX_PUSHDOWN_KEYS + 1
    ranges = [[min_key, min_key]]
    for _, lower, upper in sorted(
        keys.dropna()
        .groupBy(expr(f"key div {bucket_width}"))
        .agg(*min_max_aggs)
        .collect()
    ):
        if lower - ranges[-1][1] > bucket_width:
            ranges.append([lower, upper])
        else:
            ranges[-1][1] = upper
    return ranges
