"""Helpers for building small source folders and comparing results."""

from __future__ import annotations

import csv
import inspect
import io
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cardloom.sources.catalog import Source

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: disable auto-broadcast and partition coalescing, and sample all rows for hot keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch(
        "cardloom.operators.joins.SAMPLE_FRACTION", 1.0
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df``, before execution."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.select("*").explain()
    return buffer.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its Spark tasks read from files, including staging tables."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """A table under a schema like ``id bigint, name string``; a dictionary may leave out nulls."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from a schema and rows in the format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_source_table(source: Source, *rows: dict) -> pa.Table:
    """Build an Arrow table with the schema of ``source``; ``line_no`` defaults to the 1-based row position."""
    return make_arrow_table(
        source.schema,
        ({"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)),
    )


def write_tables(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write one Parquet file per table and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_texts(folder: Path, texts: Mapping[str, str]) -> str:
    """Write text files, preserving line endings, and return the folder path."""
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_part_files(folder: Path) -> list[Path]:
    """Recursively list the part files under ``folder``, sorted by path."""
    return sorted(folder.rglob("part-*"))


def concat_part_files(folder: Path) -> str:
    """Concatenate the contents of the part files under ``folder`` in path order."""
    return "".join(path.read_bytes().decode() for path in list_part_files(folder))


def read_csv_parts(folder: Path) -> list[dict]:
    """Parse all CSV part files under ``folder`` with :class:`csv.DictReader`."""
    texts = (path.read_bytes().decode() for path in list_part_files(folder))
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""), strict=True)
    ]


def get_sql_path(job: Callable) -> Path:
    """Return the reference SQL path for ``job``, next to its module. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def read_job_sql(job: Callable) -> str:
    """Read the reference SQL query for ``job``."""
    return get_sql_path(job).read_text(encoding="utf-8")


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB, with every Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(tuple(record.values()) for record in to_records(table))


def assert_matches_sql(df: DataFrame, sql: str, folder: Path | str) -> None:
    """Assert that ``df`` has the same schema and rows as the ``sql`` result, allowing for floating-point error."""
    actual, expected = df.toArrow(), run_sql(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys([*non_float_columns, *actual.column_names])
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    for actual_row, expected_row in zip(to_records(actual), to_records(expected)):
        assert actual_row == expected_row or all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected
