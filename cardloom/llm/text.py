"""Utilities for word counting, shingling and passing document text to Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from cardloom.operators.sizing import repartition_small_input

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
SHINGLE_WORDS = 5
# Shingle hashes are non-negative bigints.
HASH_RANGE = 1 << 63
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")), lit(0)).cast(
        "bigint"
    )


def to_utf8_bytes(text: Column) -> Column:
    """Convert ``text`` to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, as the JVM and Python each hold several copies."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


def select_id_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` for Python tasks, repartitioning small inputs to use all cores."""
    use_small_batches(docs.sparkSession)
    return repartition_small_input(
        docs.select(col("doc_id").cast("bigint"), "text", *extra_cols), "doc_id"
    )


def shingles(text: bytes, width: int) -> Iterator[bytes]:
    """Return all ``width``-word shingles, ASCII-lowercased. Shorter texts give one, or none if they have no words."""
    words = text.lower().split()
    return map(
        b" ".join, zip(*(words[start:] for start in range(min(width, len(words)))))
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct hashes of the text's :func:`shingles` in ascending order."""
    hashes = np.sort(
        np.fromiter(map(xxh3_64_intdigest, shingles(text, width)), np.uint64)
        >> np.uint64(1)
    )
    return hashes[run_starts(hashes)].view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def map_texts(
    df: DataFrame, func: Callable[[bytes], tuple], result_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``result_ddl`` columns that ``func`` computes from its bytes; null counts as empty."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [func(text.as_py()) for text in batch["text"]]
            batch = batch.drop_columns("text")
            for index, field in enumerate(arrow_schema):
                batch = batch.append_column(
                    field, pa.array([result[index] for result in results], field.type)
                )
            yield batch

    output_schema = StructType([*df.drop("text").schema, *result_schema])
    return df.withColumn("text", to_utf8_bytes(col("text"))).mapInArrow(
        map_batches, output_schema
    )
