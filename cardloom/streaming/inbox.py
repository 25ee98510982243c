"""Read the files arriving in a source folder as streaming DataFrames.

Spark's built-in CSV stream reads each file in one task, rewrites line endings in fields and rounds amounts,
so only the paths of CSV files are streamed. The batch CSV reader parses each micro-batch of files in parallel
and lands the rows as Parquet in ``landed/<kind>`` alongside the job's output, which the job then streams from.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error, struct
from pyspark.sql.streaming import DataStreamReader

from cardloom.sinks.store import Store
from cardloom.sources.catalog import (
    LINE_NO,
    SOURCES,
    MissingSource,
    Source,
    require_columns,
)
from cardloom.sources.csv_files import read_csv_as_text
from cardloom.sources.csv_records import has_records
from cardloom.sources.declared import conform_to_schema
from cardloom.sources.folder import CSV, TABLE, SourceFolder
from cardloom.storage import child, exists, is_folder, stage_by_value
from cardloom.streaming.runner import Step, run_steps

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Inbox:
    """Streaming reader for the files in ``source_dir``, used by the job that writes to ``store``."""

    def __init__(
        self, source_dir: str, store: Store, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        self.spark = store.spark
        self.sources = SourceFolder(store.spark, source_dir)
        self.store = store
        self.files_per_batch = files_per_batch
        self._landings: dict[Source, Step] = {}

    def read(self, source: Source) -> DataFrame:
        """Read the files of ``source`` as a stream with its declared schema.

        Files follow the same naming rules as in batch jobs, and may be in partition folders. A source that
        does not exist yet is expected to arrive as Parquet. Rows without ``line_no`` raise an error, since
        it is the only ordering key. A CSV value that cannot be cast to its type fails the job, which
        resumes from that file once it has been fixed.
        """
        try:
            path = self.sources.locate(source, TABLE, CSV)
        except MissingSource:
            path = child(self.sources.path, source.table + TABLE)
            log.warning("There are no %s yet; waiting for %s.", source.kind, path)
        return (
            self._read_csv(source, path)
            if path.endswith(CSV)
            else self._read_table(source, path)
        )

    def read_together(
        self, columns_by_source: Mapping[Source, Iterable[str]]
    ) -> DataFrame:
        """Union the given columns of several sources into one stream, with a single checkpoint and batch order."""
        streams = [
            self.read(source).select(
                lit(source.kind).alias("kind"), struct(*columns).alias(source.kind)
            )
            for source, columns in columns_by_source.items()
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        every_seconds: int | None = None,
        output_mode: str = "append",
    ) -> None:
        """Run ``process_batch`` on each micro-batch of a stream read from this inbox, as a :class:`~.runner.Step`."""
        run_steps(
            [
                *self._landings.values(),
                Step(stream_df, self.store, process_batch, output_mode),
            ],
            every_seconds,
        )

    def _read_table(self, source: Source, path: str) -> DataFrame:
        if (
            exists(self.spark, path)
            and self.spark.read.format("binaryFile").load(path).inputFiles()
        ):
            actual_columns = [
                name.lower() for name in self.spark.read.parquet(path).columns
            ]
            require_columns(path, actual_columns, [LINE_NO, source.key])
        return _assign_line_numbers(
            self._reader(source.schema).parquet(self._watched(path)), source
        )

    def _read_csv(self, source: Source, path: str) -> DataFrame:
        landing_store = Store(self.spark, child(self.store.path, "landed", source.kind))

        def ingest_batch(batch_df: DataFrame, tag: str) -> None:
            file_paths = [row.path for row in batch_df.collect()]
            if file_paths and has_records(self.spark, path, file_paths):
                raw_df = read_csv_as_text(
                    self.spark, path, [LINE_NO, source.key], source.columns, file_paths
                )
                typed_df = _assign_line_numbers(
                    conform_to_schema(raw_df, source), source
                )
            else:
                typed_df = self.sources.empty(source)
            load = landing_store.begin(tag)
            load.publish("rows", typed_df)
            load.commit()

        listing_df = self._reader(_BINARY_FILE_SCHEMA).load(
            self._watched(path), "binaryFile", recursiveFileLookup=True
        )
        self._landings[source] = Step(
            listing_df.select("path"), landing_store, ingest_batch
        )
        return self._reader(source.schema).parquet(
            child(landing_store.path, "rows", "*"), recursiveFileLookup=True
        )

    def _reader(self, schema: str) -> DataStreamReader:
        return self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )

    def _watched(self, path: str) -> str:
        """Return the path to monitor, using a glob pattern for a single file or a folder that does not exist yet."""
        return (
            path
            if is_folder(self.spark, path)
            else child(self.sources.path, "{" + posixpath.basename(path) + "}")
        )


def split_by_source(batch_df: DataFrame) -> dict[Source, DataFrame]:
    """Split a micro-batch from :meth:`Inbox.read_together` into one DataFrame per source, in a single pass."""
    sources = [source for source in SOURCES if source.kind in batch_df.columns]
    tables = stage_by_value(
        batch_df, "kind", [source.kind for source in sources], "batch"
    )
    return {
        source: tables[source.kind].select(f"{source.kind}.*") for source in sources
    }


def _assign_line_numbers(df: DataFrame, source: Source) -> DataFrame:
    line_no = coalesce(
        LINE_NO, raise_error(f"A row of the {source.kind} has no {LINE_NO}.")
    )
    return df.withColumn(LINE_NO, line_no).select(*source.columns)
