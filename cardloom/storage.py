"""Cluster file system helpers and shared storage for intermediate results.

Intermediate results are written to the folder set by ``spark.checkpoint.dir``, never to executor disks,
so a job survives the loss of any executor.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MIN_ROWS_PER_FILE = 500_000

_temp_folders: ContextVar[list[str]] = ContextVar("short_lived")
_max_files: ContextVar[int] = ContextVar("most_files", default=0)


def child(folder: str, *names: str) -> str:
    """Join ``names`` onto the path or URI ``folder``."""
    return posixpath.join(str(folder), *names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Move ``folder`` to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, folder)[1], hadoop_path
    ):
        raise OSError(f"{folder} could not be moved to {target}.")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders; fail if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(
        _create_temp_folder(spark, f"file://{tempfile.gettempdir()}", "session")
    )
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder inside the shared folder and return its path.

    It is deleted when the application ends, or when an enclosing :func:`short_lived_work` block exits.
    """
    path = _create_temp_folder(spark, get_shared_folder(spark), label)
    _temp_folders.get([]).append(path)
    return path


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work folders created in the block, so long-running jobs do not accumulate them."""
    created_paths: list[str] = []
    token = _temp_folders.set(created_paths)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for path in created_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def narrow_work(spark: SparkSession, rows: int) -> Iterator[None]:
    """Cap the file count of tables staged in the block, assuming up to about ``rows`` narrow rows each.

    A session's partition count is tuned for its largest tables and would produce many small files here.
    The cap scales with the row count, but always allows one file per core.
    """
    token = _max_files.set(
        max(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_FILE)
    )
    try:
        yield
    finally:
        _max_files.reset(token)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the output path for dataset ``name``: under ``output_dir`` if set, otherwise in a new work folder.

    Jobs never write to ``output_dir`` itself, so overwriting a dataset does not affect sibling datasets.
    """
    return child(output_dir or create_work_folder(spark, "output"), name)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a Parquet staging table, so downstream joins can use its actual size."""
    spark = rows.sparkSession
    path = child(create_work_folder(spark, label), "rows")
    (
        rows.coalesce(max_files) if (max_files := _max_files.get()) else rows
    ).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``build_fn``, then delete the intermediate staging tables it created."""
    path = child(create_work_folder(spark, label), "rows")
    with short_lived_work(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_count(
    rows: DataFrame, label: str, condition: Column | str
) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, count_if(condition).alias("rows")), label
    )
    return staged_df, observation.get["rows"]


def stage_by_value(
    rows: DataFrame, partition_column: str, values: Sequence[str], label: str
) -> dict[str, DataFrame]:
    """Stage ``rows`` in one pass, partitioned by ``partition_column``, and return a table for each of ``values``.

    The values must not require escaping in a partition path.
    """
    spark = rows.sparkSession
    path = child(create_work_folder(spark, label), "rows")
    rows.write.partitionBy(partition_column).parquet(path)
    schema = rows.drop(partition_column).schema
    tables = {}
    for value in values:
        partition_path = child(path, f"{partition_column}={value}")
        _make_folder(spark, partition_path)
        tables[value] = spark.read.schema(schema).parquet(partition_path)
    return tables


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, preserving partitioning and order.

    The checkpoint has the same lifetime as a folder from :func:`create_work_folder`.
    """
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _remove_at_exit(rows.sparkSession, path)
    _temp_folders.get([]).append(path)
    return checkpointed_df


def pin_shuffle(rows: DataFrame) -> DataFrame:
    """Pin ``rows`` to its underlying RDD so every action reuses the same shuffle files.

    No copy is persisted: each action reruns the final stage, and Spark recomputes lost shuffle files.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder and register it, but not its parent, for deletion on application exit."""
    path = child(parent, f"cardloom-{label}-{uuid.uuid4().hex}")
    _make_folder(spark, path)
    _remove_at_exit(spark, path)
    return path


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
