"""Bitmap-based row filtering that avoids shuffling a large table.

Filter decisions are computed on narrow tables. Joining them back would shuffle every text, and a
broadcast would grow with the corpus. Instead, each row is identified by an address: its file ``block``
and its row index, ``place``. Bitmaps are written to the shared folder, partitioned by block, and each
task reads only the bitmaps for the blocks it scans.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from cardloom.llm.text import run_starts
from cardloom.operators.sizing import shuffle_partitions
from cardloom.storage import child, list_names, stage, create_work_folder

log = logging.getLogger(__name__)

ADDRESS_COLUMNS = ("block", "place")
# Bit b of word w represents row index 64 * w + b. All-zero words are omitted, and a word may span several rows.
BITMAP_SCHEMA = "block bigint, word bigint, bits bigint"


def with_row_addresses(docs: DataFrame) -> DataFrame:
    """Return ``block``, ``place``, ``doc_id``, ``text`` and the original ``row`` struct for each document.

    Addresses are stable across scans and unique even for duplicate rows. Any input other than a plain
    Parquet scan is first staged to the shared folder so that addresses can be assigned.
    """
    if not _is_parquet_scan(docs):
        docs = stage(docs, "documents")
    metadata = docs.metadataColumn("_metadata")
    return docs.select(
        xxhash64(metadata["file_path"], shiftright(metadata["row_index"], 20)).alias(
            "block"
        ),
        metadata["row_index"].alias("place"),
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
        struct("*").alias("row"),
    )


def keep_priority() -> Column:
    """Return the sort key for choosing which row to keep: ``doc_id`` ascending, nulls last, then address."""
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", *ADDRESS_COLUMNS)


def filter_by_addresses(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose address is in ``addresses``."""
    return with_marks(df, _build_bitmaps(addresses)).filter("marked").drop("marked")


def exclude_addresses(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose address is not in ``addresses``."""
    return with_marks(df, _build_bitmaps(addresses)).filter("NOT marked").drop("marked")


def build_bitmap_words(blocks: np.ndarray, positions: np.ndarray) -> pa.Table:
    """Encode addresses as :data:`BITMAP_SCHEMA` rows. Sorted input produces the fewest rows."""
    words = positions >> 6
    starts = np.flatnonzero(run_starts(blocks) | run_starts(words))
    bits = np.bitwise_or.reduceat(np.int64(1) << (positions & 63), starts)
    return pa.table({"block": blocks[starts], "word": words[starts], "bits": bits})


def with_marks(
    df: DataFrame,
    bitmaps: DataFrame,
    block_col: str = "block",
    position_col: str = "place",
) -> DataFrame:
    """Add a ``marked`` column indicating whether ``bitmaps`` has the bit set for the row's block and position.

    Falls back to an equivalent join if PyArrow cannot open the shared folder.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(df)
    folder = child(create_work_folder(spark, "marks"), "rows")
    partitioned = bitmaps.withColumn(
        "box", pmod("block", lit(num_partitions))
    ).repartition("box")
    partitioned.groupBy("box", "block", "word").agg(
        bit_or("bits").alias("bits")
    ).write.partitionBy("box").parquet(folder)

    location = _arrow_location(folder)
    if location is None:
        log.warning(
            "PyArrow cannot read %s, so rows are shuffled to meet their marks.", folder
        )
        words = (
            spark.read.schema(BITMAP_SCHEMA)
            .parquet(folder)
            .selectExpr("block AS _block", "word AS _word", "bits")
        )
        joined = df.join(
            words,
            expr(f"{block_col} = _block AND shiftright({position_col}, 6) = _word"),
            "left",
        )
        return joined.select(
            *df.columns,
            expr(f"bit_get(bits, int({position_col} & 63)) <=> 1 AS marked"),
        )

    file_system, path = location
    existing_partitions = set(list_names(spark, folder))

    def read_marked_positions(block_id: int) -> np.ndarray:
        partition = f"box={block_id % num_partitions}"
        if partition not in existing_partitions:
            return np.empty(0, np.int64)
        words = pq.read_table(
            f"{path}/{partition}",
            filesystem=file_system,
            filters=[("block", "=", block_id)],
        )
        bits = np.flatnonzero(
            np.unpackbits(
                words["bits"].to_numpy().astype("<i8").view(np.uint8), bitorder="little"
            )
        )
        return words["word"].to_numpy()[bits >> 6] << 6 | bits & 63

    @arrow_udf("boolean")
    def is_marked(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cache: dict[int, np.ndarray] = {}
        for batch in batches:
            blocks, positions = map(np.asarray, batch)
            cache = {
                b: cache[b] if b in cache else read_marked_positions(b)
                for b in np.unique(blocks).tolist()
            }
            marks = np.zeros(len(blocks), bool)
            for block_id, marked_positions in cache.items():
                block_mask = blocks == block_id
                marks[block_mask] = np.isin(positions[block_mask], marked_positions)
            yield pa.array(marks)

    return df.withColumn("marked", is_marked(block_col, position_col))


def _build_bitmaps(addresses: DataFrame) -> DataFrame:
    return addresses.selectExpr(
        "block",
        "shiftright(place, 6) AS word",
        "shiftleft(1L, int(place & 63)) AS bits",
    )


def _arrow_location(folder: str) -> tuple[FileSystem, str] | None:
    """Resolve a Spark output folder to a PyArrow filesystem and path, or ``None`` if it is inaccessible."""
    try:
        file_system, path = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        return (
            (file_system, path)
            if file_system.get_file_info(path).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether each row of ``df`` maps deterministically to a distinct row of a Parquet file."""
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return len(plan.relation().inputFiles()) == len(df._jdf.inputFiles())
