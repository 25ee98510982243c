"""Fusion of branch CSV exports with inconsistent headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.fusion import fuse
from cardloom.plans.enrichment import build_bank_lookup
from cardloom.plans.fusion.run import FusionRun
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    LOOKUP_SOURCES,
    TRANSACTIONS,
    USERS,
)
from cardloom.sources.exports import (
    find_column_positions,
    is_readable,
    resolve_key_position,
)
from cardloom.sources.folder import SourceFolder

# Columns to read from each kind of export, in addition to its key.
BRANCH_CELLS = {
    TRANSACTIONS: ("card_id", "occurred_at", "amount", "mcc"),
    LABELS: ("target",),
    CARDS: ("user_id", "brand"),
    USERS: ("full_name", "address"),
}


def fusion_from_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files: str = "parallel",
    compression: str = "none",
) -> DataFrame:
    """Join the branch CSV exports on exact string keys and write the result with all columns as strings.

    Column positions are resolved from each file's header, so the output schema is the same for any input.
    Empty lines and lines with malformed quoting are skipped, and their count is logged.
    """
    run = FusionRun(spark, output_dir, files, compression)
    sources = SourceFolder(spark, source_dir, optional=LOOKUP_SOURCES)
    column_positions = {
        source.kind: {
            source.key: resolve_key_position(),
            **find_column_positions(*names),
        }
        for source, names in BRANCH_CELLS.items()
    }
    tables = sources.exports().tables(column_positions, usable=is_readable())
    tables[CODES.kind] = sources[CODES].select(*CODES.columns)
    lookups = [
        build_bank_lookup(source, tables[source.kind], keys="text")
        for source in LOOKUP_SOURCES
    ]
    fused = fuse(tables[TRANSACTIONS.kind], lookups)
    return run.deliver(fused)
