"""Apply each micro-batch of a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardloom.sinks.store import Store
from cardloom.sources.catalog import UnusableSource
from cardloom.storage import child, exists, short_lived_work


@dataclass
class Step:
    """A stream and its batch handler, ``apply(batch_df, tag)``, which commits one load to ``store`` under ``tag``.

    Spark replays the last micro-batch after a restart. It is skipped if its load was already committed.
    If no data has ever arrived, an empty batch initializes the store's tables.
    """

    stream: DataFrame
    store: Store
    apply: Callable[[DataFrame, str], object]
    output_mode: str = "append"
    _refusal: UnusableSource | None = None

    def start(self, every_seconds: int | None) -> StreamingQuery:
        """Start the query at the given trigger interval, or with an ``availableNow`` trigger if it is ``None``."""
        checkpoint_path = child(self.store.path, "_checkpoint")
        if self.store.view().tags and not exists(self.store.spark, checkpoint_path):
            raise FileNotFoundError(
                f"{checkpoint_path} is gone, so new batches cannot be told from those already stored."
            )
        self.store.publish()
        trigger = (
            {"availableNow": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", checkpoint_path
        )
        return writer.foreachBatch(self._apply_once).trigger(**trigger).start()

    def finish(self, query: StreamingQuery) -> None:
        """Wait for ``query`` to terminate. An unreadable source raises the same error as in a batch job."""
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if self._refusal:
                raise self._refusal from exc
            raise
        if not self.store.view().tags:
            self.apply(
                self.store.spark.createDataFrame([], self.stream.schema), "empty"
            )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in self.store.view().tags.values():
            # Force evaluation of the replayed batch, or a stateful query will not commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            with short_lived_work(batch_df.sparkSession):
                self.apply(batch_df, tag)
        except UnusableSource as exc:
            self._refusal = exc
            raise


def run_steps(steps: Sequence[Step], every_seconds: int | None = None) -> None:
    """Run chained ``steps`` once in sequence or, if ``every_seconds`` is set, concurrently until one terminates."""
    for step_group in [[step] for step in steps] if every_seconds is None else [steps]:
        with ExitStack() as stack:
            queries = []
            for step in step_group:
                queries.append(step.start(every_seconds))
                stack.callback(queries[-1].stop)
            _await_any_termination(queries)
        for step, query in zip(step_group, queries):
            step.finish(query)


def _await_any_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates. A failed query retains its exception for :meth:`Step.finish` to raise."""
    with suppress(StreamingQueryException):
        while all(query.isActive for query in queries):
            queries[-1].awaitTermination(1)
