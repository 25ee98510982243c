"""Fusion jobs for sources whose schemas are unknown apart from their join keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.functions.text import nullify_empty_strings
from cardloom.operators.inference import with_inferred_types
from cardloom.plans.enrichment import PROBE_COLUMNS, build_bank_lookup
from cardloom.plans.fusion.available import load_available_tables, fuse_available
from cardloom.plans.fusion.run import FusionRun
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    LINE_NO,
    TRANSACTIONS,
    USERS,
    Source,
)
from cardloom.sources.exports import (
    Exports,
    find_column_positions,
    is_readable,
    resolve_key_position,
)
from cardloom.sources.folder import SourceFolder
from cardloom.sources.json_files import build_label_table, stage_valid_records


def fusion_any_schema(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files: str = "parallel",
    infer_types: bool = True,
    repeats: str = "last",
    keys: str = "lenient",
    on_clash: str = "prefix",
    compression: str = "none",
) -> DataFrame:
    """Join sources on their known key columns, pass all other columns through, and write CSV.

    Column names come from CSV headers and JSON label fields. Files of the same kind are unioned by
    name, and duplicate header names get a suffix (``note``, ``note_2``). A column is inferred as numeric
    only if all of its values convert without losing digits. Skipped lines and lookups that cannot be
    joined are reported.

    Args:
        infer_types: If false, CSV values remain strings.
        repeats, keys: The duplicate-key and key-matching policies of :class:`~cardloom.operators.lookups.Lookup`.
        on_clash: The column name conflict policy of :func:`~cardloom.operators.fusion.fuse`. With
            ``overwrite``, a lookup's key column is also included.
    """
    run = FusionRun(spark, output_dir, files, compression)
    sources = SourceFolder(spark, source_dir)
    if sources.has_table("csv_lines"):
        tables = _load_export_tables(
            sources.exports(), (TRANSACTIONS, LABELS, CARDS, USERS)
        )
        tables[CODES] = sources.json_codes()
    else:
        tables = load_available_tables(sources)
    return _fuse_tables(
        run,
        _infer_table_types(tables) if infer_types else tables,
        repeats,
        keys,
        on_clash,
    )


def fusion_of_partner_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files: str = "parallel",
    compression: str = "none",
) -> DataFrame:
    """Join a partner bank's exports, which have no agreed schema, to its JSON labels and write CSV.

    Input comes from the ``partner_files`` and ``partner_lines`` tables. Schema merging and type inference
    work as in ``fusion_any_schema``. Lookups are deduplicated by keeping the last row per key.
    """
    run = FusionRun(spark, output_dir, files, compression)
    sources = SourceFolder(spark, source_dir)
    exports = Exports.from_tables(
        sources.table("partner_files"),
        sources.table("partner_lines"),
        quoted_headers=True,
    )
    labels, _ = stage_valid_records(
        exports.of_kind(LABELS.kind).own_lines().select(LINE_NO, "line")
    )
    tables = {
        LABELS: build_label_table(labels),
        **_load_export_tables(exports, (TRANSACTIONS, CARDS, USERS)),
    }
    return _fuse_tables(
        run,
        _infer_table_types({**tables, CODES: sources.json_codes()}),
        "last",
        "lenient",
        "prefix",
    )


def _load_export_tables(
    exports: Exports, sources: Collection[Source]
) -> dict[Source, DataFrame]:
    """Load one table per source, with the union of the columns in its export files."""
    exports = exports.of_kind(*(source.kind for source in sources))
    columns_by_kind = exports.column_names()
    column_positions = {}
    for source in sources:
        value_columns = [
            name
            for name in columns_by_kind[source.kind]
            if name not in (source.key, LINE_NO)
        ]
        column_positions[source.kind] = {
            source.key: resolve_key_position(),
            **find_column_positions(*value_columns),
        }
    tables = exports.tables(
        column_positions, usable=is_readable() & (col("line") != col("header"))
    )
    return {source: nullify_empty_strings(tables[source.kind]) for source in sources}


def _infer_table_types(tables: Mapping[Source, DataFrame]) -> dict[Source, DataFrame]:
    """Infer column types, leaving lookup keys as strings until the join casts them to the probe column's type."""
    return {
        source: with_inferred_types(
            df, [] if source is TRANSACTIONS else [source.key], PROBE_COLUMNS.values()
        )
        for source, df in tables.items()
    }


def _fuse_tables(
    run: FusionRun,
    tables: Mapping[Source, DataFrame],
    repeats: str,
    keys: str,
    on_clash: str,
) -> DataFrame:
    lookups = []
    for source, df in tables.items():
        if source is not TRANSACTIONS:
            columns = (
                df.drop(LINE_NO).columns
                if on_clash == "overwrite" and source is not CODES
                else None
            )
            lookups.append(
                build_bank_lookup(
                    source, df, columns=columns, repeats=repeats, keys=keys
                )
            )
    fused = fuse_available(tables[TRANSACTIONS], lookups, on_clash)
    return run.write_unless_empty(fused, tables[TRANSACTIONS])
