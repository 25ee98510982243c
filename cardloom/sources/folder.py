"""Discovery and loading of the sources in a folder, in any supported format."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from contextlib import suppress
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.functions.text import as_integer
from cardloom.sources import code_files
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    LINE_NO,
    LOADER_COLUMNS,
    TRANSACTIONS,
    USERS,
    MissingSource,
    Source,
    UnusableSource,
    require_columns,
)
from cardloom.sources.csv_files import read_csv_as_text
from cardloom.sources.declared import conform_to_schema
from cardloom.sources.exports import Exports
from cardloom.sources.json_files import (
    read_json_codes,
    read_json_labels,
    read_label_documents,
    stage_valid_records,
)
from cardloom.sources.label_files import (
    LabelDocuments,
    parse_documents,
    split_record_lines,
)
from cardloom.sources.text_files import read_documents, read_lines, with_line_numbers
from cardloom.storage import child, exists, list_names, stage

log = logging.getLogger(__name__)

TABLE = ".parquet"
CSV = ".csv"
JSON = ".json"
JSON_LINES = ".jsonl"
JSON_FORMATS = {LABELS: (JSON, JSON_LINES), CODES: (JSON,)}


class SourceFolder:
    """A folder of sources, each a file or a folder of files named as in :mod:`.catalog`.

    Any source can be a Parquet table or CSV with a header; labels and codes can also be JSON. The
    first format found, in that order, is used. A bare name like ``labels`` is tried last, and a table
    with that name matches only if it has the source's key column.

    Args:
        optional: Sources that are treated as empty, with a warning, if they are missing.
        tracked: Sources whose rows are tracked across runs, and so must provide their own
            ``line_no`` and ``delivered_on``. Generated line numbers would restart in every folder.
        locations: Path overrides by source kind, used instead of searching the folder.
        as_text: Whether to read declared columns as strings, preserving values like ``$5.00`` and ``01``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        optional: Collection[Source] = (),
        tracked: Collection[Source] = (),
        locations: Mapping[str, str] | None = None,
        as_text: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.optional = optional
        self.tracked = tracked
        self.locations = locations or {}
        self.as_text = as_text
        self._declared: dict[Source, DataFrame] = {}

    def __getitem__(self, source: Source) -> DataFrame:
        """Read ``source`` with its declared schema, followed by any extra columns.

        Missing columns are null. A value that cannot be cast, or would be rounded, raises an error.
        The only exception is JSON labels with non-integer ids, which are skipped with a warning.
        """
        if source not in self._declared:
            try:
                df = self.as_found(source, single=source.columns)
                if source.key not in df.columns:
                    raise UnusableSource(
                        f"the {source.kind} in {self.path} have no column {source.key}"
                    )
                if (
                    source is LABELS
                    and not self.as_text
                    and self.locate(source).endswith(JSON_FORMATS[source])
                ):
                    df = _with_integer_ids(df)
            except MissingSource as error:
                if source not in self.optional:
                    raise
                df = self._go_without(source, error)
            self._declared[source] = conform_to_schema(df, source, self.as_text)
        return self._declared[source]

    def as_found(self, source: Source, single: Collection[str] = ()) -> DataFrame:
        """Read ``source`` with its original schema, plus ``line_no``. CSV and JSON values are strings.

        A CSV file is rejected if any name in ``single`` is duplicated in its header.
        """
        path = self.locate(source)
        required_columns = [
            name
            for name in LOADER_COLUMNS
            if name in source.columns and source in self.tracked
        ]
        if path.endswith(CSV):
            df = read_csv_as_text(self.spark, path, required_columns, single)
        elif path.endswith(TABLE):
            df = self.spark.read.parquet(path)
            require_columns(path, df.columns, required_columns)
            if LINE_NO not in df.columns:
                df = with_line_numbers(df)
        else:
            require_columns(path, (), required_columns)
            df = (read_json_labels if source is LABELS else read_json_codes)(
                self.spark, path
            )
        if source is LABELS and LABELS.key not in df.columns:
            df = df.withColumnRenamed("id", LABELS.key)
        return df

    def empty(self, source: Source) -> DataFrame:
        """Return an empty DataFrame with the declared schema of ``source``."""
        return conform_to_schema(
            self.spark.range(1).limit(0).select(), source, self.as_text
        )

    def has_table(self, name: str) -> bool:
        """Return whether the folder contains the Parquet table ``name``."""
        return name + TABLE in self._names

    def table(self, name: str) -> DataFrame:
        """Read the Parquet table ``name`` from the folder, as stored."""
        if not self.has_table(name):
            raise MissingSource(f"there is no table {name} in {self.path}")
        return self.spark.read.parquet(child(self.path, name + TABLE))

    def exports(self) -> Exports:
        """Read the ``csv_files`` and ``csv_lines`` tables, falling back to the folder's CSV files as raw lines."""
        if self.has_table("csv_lines"):
            return Exports.from_tables(self.table("csv_files"), self.table("csv_lines"))
        paths = {TRANSACTIONS.kind: self.locate(TRANSACTIONS, CSV)}
        for source in (LABELS, CARDS, USERS):
            try:
                paths[source.kind] = self.locate(source, CSV)
            except MissingSource as error:
                log.warning("Treating the %s as empty: %s.", source.kind, error)
        return Exports.from_paths(self.spark, paths)

    def label_documents(self) -> LabelDocuments:
        """Read and parse the ``.json`` label files."""
        if self.has_table("label_files"):
            return LabelDocuments(parse_documents(self._label_files(JSON)))
        return read_label_documents(self.spark, self.locate(LABELS, JSON))

    def label_lines(self) -> DataFrame:
        """Return ``file_id``, ``record_no`` and ``line`` for every line of the ``.jsonl`` label files."""
        if self.has_table("label_files"):
            return split_record_lines(self._label_files(JSON_LINES))
        lines = read_lines(self.spark, self.locate(LABELS, JSON_LINES))
        return lines.selectExpr("file_id", "line_no - file_id + 1 AS record_no", "line")

    def whole_labels(self) -> DataFrame:
        """Return ``file_id``, ``label_id`` and the ``fields`` map for every JSON and JSON Lines label."""
        label_dfs = []
        with suppress(MissingSource):
            label_dfs.append(
                stage(
                    self.label_documents().reported().whole_labels().drop("position"),
                    "labels",
                )
            )
        with suppress(MissingSource):
            label_dfs.append(
                stage_valid_records(self.label_lines().drop("record_no"))[0]
            )
        if not label_dfs:
            raise MissingSource(f"there is no JSON labels file in {self.path}")
        return reduce(DataFrame.unionByName, label_dfs)

    def code_documents(self) -> DataFrame:
        """Read the ``mcc_files`` table, falling back to the folder's JSON code lists with the same schema."""
        if self.has_table("mcc_files"):
            return self.table("mcc_files")
        return read_documents(self.spark, self.locate(CODES, JSON))

    def json_labels(self) -> DataFrame:
        """Return ``transaction_id`` and ``target`` for valid JSON labels, plus extra fields when reading raw files."""
        if self.has_table("label_files"):
            return stage(
                self.label_documents().labels().select(LABELS.key, "target"), "labels"
            )
        try:
            return _with_integer_ids(
                read_json_labels(self.spark, self.locate(LABELS, JSON, JSON_LINES))
            ).drop(LINE_NO)
        except (MissingSource, UnusableSource) as error:
            return self._go_without(LABELS, error).select(LABELS.key, "target")

    def json_codes(self) -> DataFrame:
        """Return the code table from the latest valid JSON code list, if there is one."""
        try:
            return code_files.parse_latest_version(self.code_documents())
        except MissingSource as error:
            return self._go_without(CODES, error)

    def locate(self, source: Source, *formats: str) -> str:
        """Resolve the path of ``source`` in one of ``formats``, defaulting to all formats it supports."""
        formats = formats or (TABLE, CSV, *JSON_FORMATS.get(source, ()))
        if override_path := self.locations.get(source.kind):
            if not exists(self.spark, override_path):
                raise MissingSource(
                    f"there is no {source.kind} file at {override_path}"
                )
            if not override_path.endswith(formats):
                raise UnusableSource(f"{override_path} is none of {', '.join(formats)}")
            return override_path
        preferred_names = [
            stem + extension
            for extension in formats
            for stem in (source.table, *source.file_stems)
        ]
        for name in filter(
            self._names.__contains__,
            [*preferred_names, *(source.kind + extension for extension in formats)],
        ):
            if (
                name != source.kind + TABLE
                or source.key in self.table(source.kind).columns
            ):
                return child(self.path, name)
        raise MissingSource(f"there is no {source.kind} file in {self.path}")

    @cached_property
    def _names(self) -> set[str]:
        return set(list_names(self.spark, self.path))

    def _label_files(self, extension: str) -> DataFrame:
        return self.table("label_files").filter(col("file_name").endswith(extension))

    def _go_without(self, source: Source, error: Exception) -> DataFrame:
        log.warning("Treating the %s as empty: %s.", source.kind, error)
        return self.empty(source)


def _with_integer_ids(labels: DataFrame) -> DataFrame:
    labels = labels.withColumn(LABELS.key, as_integer(col(LABELS.key)))
    if invalid_count := labels.filter(col(LABELS.key).isNull()).count():
        log.warning("Passed over %d labels whose id is no integer.", invalid_count)
    return labels.filter(col(LABELS.key).isNotNull())
