"""Join keys and output column names for enriching transactions from the four lookup tables.

::

    transactions.id       ->  labels.transaction_id
    transactions.card_id  ->  cards.id,  then  cards.user_id  ->  users.id
    transactions.mcc      ->  codes.mcc
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import Any, Protocol

from pyspark.sql import DataFrame

from cardloom.operators.fusion import fuse
from cardloom.operators.lookups import FusionError, Lookup
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.sizing import fits_broadcast
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    LINE_NO,
    LOOKUP_SOURCES,
    TRANSACTIONS,
    USERS,
    Source,
)
from cardloom.storage import stage

# The probe-side join key for each lookup. It comes from cards for users, and from transactions otherwise.
PROBE_COLUMNS = {LABELS: "id", CARDS: "card_id", USERS: "user_id", CODES: "mcc"}
FOUND_FLAGS = {
    LABELS: "label_found",
    CARDS: "card_found",
    USERS: "user_found",
    CODES: "mcc_found",
}
COLUMN_RENAMES = {
    CARDS: {"status": "card_status", "updated_at": "card_updated_at"},
    USERS: {"city": "user_city", "updated_at": "user_updated_at"},
}


def _fused_names(source: Source, columns: Iterable[str]) -> dict[str, str]:
    renames = COLUMN_RENAMES.get(source, {})
    return {
        name: renames.get(name, name)
        for name in columns
        if name not in (source.key, LINE_NO)
    }


# Maps each fused column to its lookup source, in the column order of the unified dataset.
COLUMN_SOURCES = {
    **{
        name: source
        for source in LOOKUP_SOURCES
        for name in _fused_names(source, source.columns).values()
    },
    **{flag: source for source, flag in FOUND_FLAGS.items()},
}


class Sources(Protocol):
    """Provides the DataFrame for each source: a :class:`~cardloom.sources.folder.SourceFolder` or a plain dict."""

    def __getitem__(self, source: Source, /) -> DataFrame: ...


def build_bank_lookup(source: Source, df: DataFrame, **lookup_options: Any) -> Lookup:
    """Build the lookup for ``source`` from ``df``, forwarding ``lookup_options`` to :class:`Lookup`."""
    via = CARDS.kind if source is USERS else None
    return Lookup(
        source.kind, df, source.key, PROBE_COLUMNS[source], via, **lookup_options
    )


def unify(transactions: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per transaction, with all columns from each lookup's latest match and the match flags."""
    lookups = []
    for source in LOOKUP_SOURCES:
        lookup_df = sources[source]
        lookups.append(
            build_bank_lookup(
                source,
                lookup_df,
                columns=_fused_names(source, lookup_df.columns),
                found=FOUND_FLAGS[source],
            )
        )
    return fuse(transactions, lookups, on_clash="prefix")


def enrich(
    df: DataFrame,
    sources: Sources,
    columns: Sequence[str],
    *,
    even_keys: bool = False,
    ranged_by: Sequence[str] = (),
) -> DataFrame:
    """Append the requested lookup ``columns`` to ``df``, as :func:`unify` would produce them.

    Only the required lookups are read and joined. See :func:`fuse` for ``even_keys`` and ``ranged_by``.
    """
    lookups = [
        _build_partial_lookup(source, sources[source], columns)
        for source in get_required_lookups(columns)
    ]
    return fuse(df, lookups, even_keys=even_keys, ranged_by=ranged_by).select(
        *df.columns, *columns
    )


class StaticLookups:
    """A reusable form of :func:`enrich` for joining many batches to static lookups.

    Each lookup is deduplicated to its latest row per key and staged once. Cards are joined to their holders once.
    """

    def __init__(self, sources: Sources, columns: Sequence[str]) -> None:
        self.columns = columns
        self.lookups = []
        holder_columns = [name for name in columns if COLUMN_SOURCES[name] is USERS]
        for source in (
            source for source in get_required_lookups(columns) if source is not USERS
        ):
            lookup = _build_partial_lookup(
                source, current_rows(sources, source).select(*source.columns), columns
            )
            lookup_df, column_mapping = lookup.rows, lookup.outputs
            if source is CARDS and holder_columns:
                holder_lookup = replace(
                    _build_partial_lookup(USERS, sources[USERS], columns), via=None
                )
                lookup_df, column_mapping = fuse(
                    lookup_df, [holder_lookup]
                ), column_mapping | dict(zip(holder_columns, holder_columns))
            lookup_df = stage(
                lookup_df.select(source.key, *column_mapping), source.kind
            )
            defaults = {
                flag: False for flag in FOUND_FLAGS.values() if flag in column_mapping
            }
            self.lookups.append(
                replace(
                    lookup,
                    rows=lookup_df,
                    columns=column_mapping,
                    repeats="unique",
                    defaults=defaults,
                )
            )

    def enrich(self, batch_df: DataFrame) -> DataFrame:
        """Append the lookup columns to ``batch_df``, reading it only once even if large lookups scan its keys."""
        if not all(fits_broadcast(lookup.rows) for lookup in self.lookups):
            batch_df = stage(batch_df, "batch")
        return fuse(batch_df, self.lookups).select(*batch_df.columns, *self.columns)


def get_required_lookups(columns: Iterable[str]) -> list[Source]:
    """Return the lookup sources that must be joined to produce the given fused columns."""
    if unknown_columns := sorted(set(columns) - set(COLUMN_SOURCES)):
        raise FusionError(f"No lookup gives {', '.join(unknown_columns)}.")
    required_sources = {COLUMN_SOURCES[name] for name in columns}
    return [
        source
        for source in LOOKUP_SOURCES
        if source in required_sources or (source is CARDS and USERS in required_sources)
    ]


def current_rows(sources: Sources, source: Source, **totals) -> DataFrame:
    """Return the latest row for each non-null key of ``source``, plus the per-key aggregates in ``totals``."""
    return keep_latest_per_key(
        sources[source].filter(f"{source.key} IS NOT NULL"), source.key, totals=totals
    )


def get_latest_payments(sources: Sources, *columns: str) -> DataFrame:
    """Return ``line_no``, ``id`` and ``columns`` for each transaction's latest row, keeping all rows with a null id."""
    transactions = sources[TRANSACTIONS].select(LINE_NO, TRANSACTIONS.key, *columns)
    return transactions.filter("id IS NULL").unionByName(
        current_rows({TRANSACTIONS: transactions}, TRANSACTIONS)
    )


def _build_partial_lookup(
    source: Source, df: DataFrame, columns: Sequence[str]
) -> Lookup:
    """Build a lookup limited to the requested fused ``columns`` that ``source`` provides."""
    column_mapping = {
        source_column: name
        for source_column, name in _fused_names(source, source.columns).items()
        if name in columns
    }
    found_flag = FOUND_FLAGS[source] if FOUND_FLAGS[source] in columns else None
    return build_bank_lookup(source, df, columns=column_mapping, found=found_flag)
