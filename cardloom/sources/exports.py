"""Branch CSV exports, read as raw lines with a separate header per file."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from cardloom.functions.csv_text import (
    normalize_header_names,
    split_malformed_cells,
    plain_fields,
    position_of,
    split_raw_cells,
    unquote,
)
from cardloom.functions.shaping import prevent_inlining
from cardloom.operators.joins import keyed_join
from cardloom.operators.sizing import repartition_small_input
from cardloom.sources.catalog import LABELS, LINE_NO, MAX_COLUMNS, UnusableSource
from cardloom.sources.text_files import read_lines
from cardloom.storage import stage, stage_by_value

log = logging.getLogger(__name__)

# Maps the name of each cell to extract to its zero-based position, computed from the file's metadata row.
Positions = Mapping[str, Column]


def find_column_position(name: str) -> Column:
    """Return the position of the first column called ``name`` in a file's ``header``, or null if absent."""
    return position_of(col("names"), name)


def find_column_positions(*names: str) -> Positions:
    """Map each of ``names`` to its position, using :func:`find_column_position`."""
    return {name: find_column_position(name) for name in names}


def find_named_key_position() -> Column:
    """Return the ``header`` position of the key column for the file's ``kind``, or null if absent."""
    key_name = when(col("kind") == LABELS.kind, LABELS.key).otherwise("id")
    return position_of(col("names"), key_name)


def resolve_key_position() -> Column:
    """Return the position of a file's key column, falling back to the first column."""
    return coalesce(find_named_key_position(), lit(0))


def merge_positions_by_kind(positions_by_kind: Mapping[str, Positions]) -> Positions:
    """Merge per-kind positions into one mapping, so that all kinds can be parsed in a single pass."""
    cases_by_name = defaultdict(list)
    for kind, positions in positions_by_kind.items():
        is_kind = col("kind") == kind
        for name, position in positions.items():
            cases_by_name[name].append(when(is_kind, position))
    return {name: coalesce(*positions) for name, positions in cases_by_name.items()}


@dataclass(frozen=True, eq=False)
class Exports:
    """CSV files represented as two tables, so that the lines of a large file can be processed in parallel.

    Attributes:
        files: ``file_id``, ``kind``, ``header`` and the header's column ``names``.
        lines: ``line_no``, ``file_id`` and ``line``, for the lines after the header.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(
        cls, files: DataFrame, lines: DataFrame, quoted_headers: bool = False
    ) -> Exports:
        """Parse each header in ``files`` into ``names``, splitting on every comma unless ``quoted_headers`` is set."""
        header = col("header")
        cells = (
            transform(split_malformed_cells(header), unquote)
            if quoted_headers
            else F.split(header, ",")
        )
        return cls(files.withColumn("names", normalize_header_names(cells)), lines)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> Exports:
        """Read the CSV file, or folder of CSV files, that ``paths`` specifies for each kind."""
        header_dfs, line_dfs = [], []
        for index, (kind, path) in enumerate(paths.items()):
            # Interleave line numbers and file ids to keep them unique across kinds.
            interleaved_ids = {
                name: col(name) * len(paths) + index for name in (LINE_NO, "file_id")
            }
            raw_lines = read_lines(spark, path).withColumns(interleaved_ids)
            is_header = col(LINE_NO) == col("file_id")
            header_dfs.append(
                raw_lines.filter(is_header).select("file_id", lit(kind), "line")
            )
            line_dfs.append(raw_lines.filter(~is_header))
        headers = reduce(DataFrame.union, header_dfs).toDF("file_id", "kind", "header")
        return cls.from_tables(
            stage(headers, "headers"),
            reduce(DataFrame.union, line_dfs),
            quoted_headers=True,
        )

    def of_kind(self, *kinds: str) -> Exports:
        """Filter the files to the given kinds."""
        return Exports(self.files.filter(col("kind").isin(*kinds)), self.lines)

    def own_lines(self) -> DataFrame:
        """Return the raw lines that belong to these files."""
        return keyed_join(
            self.lines, self.files.select("file_id"), "file_id", "left_semi"
        )

    def column_names(self) -> dict[str, list[str]]:
        """Return the distinct header names per kind in order of appearance, excluding each file's key."""
        names = self.files.select(
            "file_id",
            "kind",
            resolve_key_position().alias("key_position"),
            posexplode("names").alias("position", "name"),
        ).filter("position != key_position AND name != ''")
        first_seen = names.groupBy("kind", "name").agg(
            F.min(struct("file_id", "position")).alias("place")
        )
        name_rows = first_seen.orderBy("place").take(MAX_COLUMNS + 1)
        if len(name_rows) > MAX_COLUMNS:
            raise UnusableSource(f"the headers name more than {MAX_COLUMNS} columns")
        columns_by_kind = defaultdict(list)
        for row in name_rows:
            columns_by_kind[row.kind].append(row.name)
        return columns_by_kind

    def parsed(self, positions: Positions | None = None) -> DataFrame:
        """Parse every line with RFC 4180 quoting.

        Returns the line and file columns, the raw ``cells`` with quotes intact, a ``cell`` struct of
        the values at the named ``positions``, and a ``fault``: ``empty``, ``quoting``, ``short``,
        ``long`` or null. Missing cells are null and empty cells are empty strings.
        """
        positions = positions or {}
        line = col("line")
        cells = col("cells")
        header_width = col("width")
        lines = self._with_files(positions, size("names").alias("width"))
        parse_error = (
            when(line == "", "empty")
            .when(cells.isNull(), "quoting")
            .when(size(cells) < header_width, "short")
            .when(size(cells) > header_width, "long")
        )
        values = [
            unquote(get(cells, col("positions")[name])).alias(name)
            for name in positions
        ]
        return lines.withColumn(
            "cells", prevent_inlining(split_raw_cells(line))
        ).select(
            *self.lines.columns,
            "kind",
            "header",
            "cells",
            struct(*values).alias("cell"),
            parse_error.alias("fault"),
        )

    def tables(
        self, positions_by_kind: Mapping[str, Positions], usable: Column
    ) -> dict[str, DataFrame]:
        """Apply :func:`split_by_kind` to the :meth:`parsed` lines matching ``usable``, and log how many are skipped."""
        observation = Observation()
        skipped_counts = [
            count_if(~usable & (col("kind") == kind)).alias(kind)
            for kind in positions_by_kind
        ]
        lines = (
            self.of_kind(*positions_by_kind)
            .parsed(merge_positions_by_kind(positions_by_kind))
            .observe(observation, *skipped_counts)
        )
        tables = split_by_kind(lines.filter(usable), positions_by_kind)
        log.info(
            "Skipped lines: %s.",
            ", ".join(f"{count} of {kind}" for kind, count in observation.get.items()),
        )
        return tables

    def split(self, positions: Positions) -> DataFrame:
        """Split non-empty lines on every comma, adding ``kind`` and a ``cell`` struct as in :meth:`parsed`."""
        lines = self._with_files(positions).filter(col("line") != "")
        values = [
            get("fields", col("positions")[name]).alias(name) for name in positions
        ]
        return lines.withColumn(
            "fields", prevent_inlining(plain_fields(col("line")))
        ).select(*self.lines.columns, "kind", struct(*values).alias("cell"))

    def _with_files(self, positions: Positions, *file_columns: Column) -> DataFrame:
        """Join lines to their file metadata, so that each header is evaluated once rather than per line."""
        positions_struct = struct(
            *(position.alias(name) for name, position in positions.items())
        ).alias("positions")
        return keyed_join(
            repartition_small_input(self.lines, LINE_NO),
            self.files.select("*", positions_struct, *file_columns),
            "file_id",
            "inner",
        )


def is_readable() -> Column:
    """Return whether a line from :meth:`Exports.parsed` has cells, even if too few or too many."""
    return (col("line") != "") & col("cells").isNotNull()


def split_by_kind(
    lines: DataFrame,
    positions_by_kind: Mapping[str, Positions],
    *passthrough_columns: str,
) -> dict[str, DataFrame]:
    """Return one table per kind from ``lines`` parsed or split with ``merge_positions_by_kind(positions_by_kind)``.

    Each table has ``line_no``, the ``passthrough_columns`` and the cells for its kind. Staging scans
    the text only once and gives each table accurate size statistics for downstream joins.
    """
    staged = stage_by_value(
        lines.select("kind", LINE_NO, *passthrough_columns, "cell"),
        "kind",
        list(positions_by_kind),
        "exports",
    )
    cell = col("cell")
    return {
        kind: df.select(
            LINE_NO,
            *passthrough_columns,
            *(cell[name].alias(name) for name in positions_by_kind[kind]),
        )
        for kind, df in staged.items()
    }
