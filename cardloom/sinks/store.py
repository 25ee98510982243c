"""Crash-safe, append-only Parquet tables with atomic commits.

A load writes new ``<table>/load=<number>`` partitions, then an empty commit marker. Readers see only
committed loads, so a load's tables become visible atomically. Written data is immutable, so an update
writes only its own rows instead of rewriting the table. A store supports only one writer
at a time.

Outputs read by external tools are *published* instead: they are written to a staging directory and moved
into the table after the commit, so the table directory is plain Parquet with each row exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.screens import KeyStats, key_stats_aggregates, anti_join
from cardloom.operators.sizing import estimated_bytes, fits_broadcast
from cardloom.storage import (
    child,
    create_marker,
    exists,
    list_names,
    move_folder,
    stage,
)

LOAD = "load"
MAX_LAYERS = 32

_MARKERS_DIR = "_loads"
_ASIDE_DIR = "_aside"
_BEGUN, _DONE = "begun", "done"
_TAG_PATTERN = re.compile(r"[\w-]+")


class Store:
    """A set of tables under ``path``, made up of committed loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.schemas: dict[str, StructType] = {}
        self._tags: dict[int, str] = {}
        self._last_begun = 0

    def view(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later loads."""
        # There can be many markers, so list them only if a load may have started or committed since they were cached.
        if self._last_begun not in self._tags or exists(
            self.spark, self._marker(self._last_begun + 1, _BEGUN)
        ):
            markers = [
                name.split(".")
                for name in list_names(self.spark, child(self.path, _MARKERS_DIR))
            ]
            self._last_begun = max(
                (int(load_number) for load_number, _, _ in markers), default=0
            )
            self._tags = {
                int(load_number): tag
                for load_number, state, tag in markers
                if state == _DONE
            }
        return Snapshot(self, dict(self._tags))

    def begin(self, tag: str = LOAD) -> Load:
        """Start a load with the next load number. ``tag`` lets a later run identify it."""
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"The tag {tag!r} may hold letters, digits, underscores and hyphens only."
            )
        committed_tags = self.view().tags
        self._last_begun += 1
        create_marker(self.spark, self._marker(self._last_begun, _BEGUN))
        return Load(self, {**committed_tags, self._last_begun: tag}, self._last_begun)

    def complete(self, load_number: int, tag: str) -> None:
        """Commit the given load, making all of its writes visible."""
        create_marker(self.spark, self._marker(load_number, _DONE, tag))
        self._tags[load_number] = tag
        self.publish()

    def publish(self) -> None:
        """Move committed loads' staged output into its tables, including any left by an interrupted run."""
        staging_dir = child(self.path, _ASIDE_DIR)
        committed_tags = self.view().tags
        for name in list_names(self.spark, staging_dir):
            load_number, table = name.split(".")
            if int(load_number) in committed_tags:
                move_folder(
                    self.spark,
                    child(staging_dir, name),
                    child(self.path, table, f"{LOAD}={load_number}"),
                )

    def compact(self, table: str, key: str) -> None:
        """Compact the most recent loads of an upsert table once it spans more than ``MAX_LAYERS`` loads.

        The oldest loads are skipped while each is larger than all later loads combined, so small updates
        never trigger a rewrite of a large table. Only the latest row per ``key`` is kept. The
        superseded partitions are never read again and can be left to a retention policy.
        """
        snapshot = self.view()
        layers = snapshot.layers(table)
        if len(layers) <= MAX_LAYERS:
            return
        sizes = [
            estimated_bytes(snapshot.read(table, [load_number]))
            for load_number in layers
        ]
        while len(layers) > 2 and sizes[0] > sum(sizes[1:]):
            layers, sizes = layers[1:], sizes[1:]
        df = snapshot.read(table, layers)
        load = self.begin(f"{_get_compaction_prefix(table)}{layers[0]}")
        load.write(
            table, keep_latest_per_key(df, key, LOAD).select(*df.drop(LOAD).columns)
        )
        load.commit()

    def _marker(self, load_number: int, state: str, tag: str = LOAD) -> str:
        return child(self.path, _MARKERS_DIR, f"{load_number}.{state}.{tag}")


class Snapshot:
    """A view of a store's tables over a fixed set of loads, given as a mapping of load number to tag."""

    def __init__(self, store: Store, tags: Mapping[int, str]) -> None:
        self.store = store
        self.tags = tags

    def layers(self, table: str) -> list[int]:
        """Return the load numbers that make up ``table``, oldest first; empty if it was never written."""
        layers: list[int] = []
        for load_number, tag in sorted(self.tags.items()):
            if tag.startswith(_get_compaction_prefix(table)):
                layers = layers[
                    : layers.index(int(tag.removeprefix(_get_compaction_prefix(table))))
                ]
            layers.append(load_number)
        partition_dirs = set(
            list_names(self.store.spark, child(self.store.path, table))
        )
        return [
            load_number
            for load_number in layers
            if f"{LOAD}={load_number}" in partition_dirs
        ]

    def has(self, table: str) -> bool:
        """Return whether any load in this snapshot wrote to ``table``."""
        return bool(self.layers(table))

    def appended(self, table: str) -> DataFrame:
        """Return all rows appended to ``table``, with their ``load`` number."""
        return self.read(table, self.layers(table))

    def current(
        self,
        table: str,
        key: str,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
        may_replace: str | None = None,
    ) -> DataFrame:
        """Return the latest row per ``key``. Keys must be unique within each load.

        ``only`` is a row filter, applied before the base load (the oldest and largest) is joined with
        the updates. ``may_replace`` is a predicate that must hold for every row whose key exists in an
        earlier load. When most keys are new, it leaves few keys to anti-join against the base load.
        """
        layers = self.layers(table)
        base_df = only(self.read(table, layers[:1]).drop(LOAD))
        if len(layers) == 1:
            return base_df
        delta_df = self.read(table, layers[1:])
        updates_df = (
            keep_latest_per_key(delta_df, key, LOAD) if len(layers) > 2 else delta_df
        ).drop(LOAD)
        updated_keys = updates_df.select(key)
        key_stats = None
        if may_replace and not fits_broadcast(updated_keys):
            observation = Observation()
            updated_keys = stage(
                delta_df.filter(may_replace)
                .select(key)
                .observe(observation, *key_stats_aggregates(key)),
                "replacing",
            )
            key_stats = KeyStats(**observation.get)
        unchanged_df = anti_join(base_df, updated_keys, key, key_stats)
        return unchanged_df.unionByName(only(updates_df)).select(*base_df.columns)

    def read(self, table: str, load_numbers: list[int]) -> DataFrame:
        """Read the rows that the given loads wrote to ``table``, with their ``load`` number."""
        table_dir = child(self.store.path, table)
        if not load_numbers:
            raise FileNotFoundError(f"No completed load has written {table_dir}.")
        reader = self.store.spark.read.option("basePath", table_dir)
        if table in self.store.schemas:
            reader = reader.schema(
                StructType(list(self.store.schemas[table])).add(LOAD, "integer")
            )
        return reader.parquet(
            *(self._folder(table, load_number) for load_number in load_numbers)
        )

    def _folder(self, table: str, load_number: int) -> str:
        return child(self.store.path, table, f"{LOAD}={load_number}")


class Load(Snapshot):
    """An in-progress load. It can read its own writes; other readers see them after :meth:`commit`."""

    def __init__(self, store: Store, tags: Mapping[int, str], load_number: int) -> None:
        super().__init__(store, tags)
        self.number = load_number

    def write(self, table: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to this load's partition of ``table`` and return the stored rows."""
        partition_dir = self._folder(table, self.number)
        df.write.partitionBy(*partition_by).parquet(partition_dir)
        self.store.schemas[table] = df.schema
        return self.store.spark.read.schema(df.schema).parquet(partition_dir)

    def publish(self, table: str, df: DataFrame, *partition_by: str) -> None:
        """Stage ``df`` for an append-only output. No reader, including this load, sees it before :meth:`commit`."""
        df.write.partitionBy(*partition_by).parquet(
            child(self.store.path, _ASIDE_DIR, f"{self.number}.{table}")
        )
        self.store.schemas[table] = df.schema

    def commit(self) -> None:
        """Mark the load as committed."""
        self.store.complete(self.number, self.tags[self.number])


def _get_compaction_prefix(table: str) -> str:
    """Return the tag prefix for a compaction of ``table``. The full tag ends with the first load number it replaces."""
    return f"merged-{table}-from-"
