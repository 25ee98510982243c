"""Best-effort fusion that tolerates missing or unusable sources."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.fusion import fuse
from cardloom.operators.lookups import Lookup, find_usable_lookups
from cardloom.operators.sizing import repartition_small_input
from cardloom.plans.enrichment import build_bank_lookup
from cardloom.plans.fusion.run import FusionRun
from cardloom.sources.catalog import (
    LINE_NO,
    SOURCES,
    TRANSACTIONS,
    MissingSource,
    Source,
    UnusableSource,
)
from cardloom.sources.folder import SourceFolder

log = logging.getLogger(__name__)


def fusion_of_available_sources(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files: str = "parallel",
    locations: Mapping[str, str] | None = None,
    compression: str = "none",
) -> DataFrame:
    """Join transactions to the available lookups, keeping all matches, and write CSV.

    A lookup that is missing, empty, unreadable or lacks its join key on either side is skipped with a
    warning that gives the reason, and its columns are omitted. ``locations`` maps source kinds to
    paths that override ``source_dir``.
    """
    run = FusionRun(spark, output_dir, files, compression)
    tables = load_available_tables(SourceFolder(spark, source_dir, locations=locations))
    transactions = tables.pop(TRANSACTIONS)
    lookups = [
        build_bank_lookup(source, df, repeats="all", keys="lenient")
        for source, df in tables.items()
    ]
    fused = fuse_available(
        repartition_small_input(transactions, LINE_NO), lookups, on_clash="suffix"
    )
    return run.write_unless_empty(fused, transactions)


def load_available_tables(sources: SourceFolder) -> dict[Source, DataFrame]:
    """Load each readable source with its actual columns. Transactions fall back to an empty table."""
    tables = {}
    for source in SOURCES:
        try:
            tables[source] = sources.as_found(source)
        except (MissingSource, UnusableSource) as error:
            log.warning("Skipped the %s: %s.", source.kind, error)
    if TRANSACTIONS not in tables:
        tables[TRANSACTIONS] = sources.empty(TRANSACTIONS)
    return tables


def fuse_available(
    fact: DataFrame, lookups: Sequence[Lookup], on_clash: str
) -> DataFrame:
    """Join ``fact`` to the non-empty, joinable ``lookups`` and log a warning for each one skipped."""
    usable_lookups, skip_reasons = find_usable_lookups(fact, lookups)
    for name, reason in skip_reasons.items():
        log.warning("Skipped the %s: %s.", name, reason)
    return fuse(fact, usable_lookups, on_clash)
