"""Best-fit bin packing of an entire corpus, in bulk-synchronous passes.

Best-fit decreasing processes pieces from longest to shortest and assigns each to the smallest gap
(unused sequence capacity) that fits it. With gaps and pieces sorted together by descending size,
that is the most recent unassigned gap, so assignment reduces to bracket matching. Each pass

1. range-partitions and sorts the pending pieces and the gaps,
2. computes each row's stack depth from its rank and the counts of the preceding rows,
3. matches each piece to the preceding gap at the same depth, so pieces competing for the same gap
   are resolved by rank, and
4. subtracts the assigned lengths from the gaps.

Only per-size counts are collected to the driver, and no group has more than twice the capacity in
rows, even if lengths are skewed. A gap provides one slot for each time the longest pending piece
fits in it, which keeps the number of passes low even for very short documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.llm.text import select_id_and_text, to_utf8_bytes
from cardloom.llm.tokenizer import load_encoder, tokenize_into_pieces
from cardloom.storage import narrow_work, stage, stage_with_count

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, and every piece after the first has exactly ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (of the ids as little-endian uint32), ``sequence_id`` and ``offset``.

    Null or empty text is encoded as just ``end_id``. Every row is packed, even if its ``doc_id``
    is null or duplicated. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = load_encoder(docs.sparkSession, tokenizer_file)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA)))

    def build_piece_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = tokenize_into_pieces(batch, encoder, end_id, capacity, "<u4")
            rows = [
                (doc_id, index, start, len(ids), zlib.crc32(ids))
                for doc_id, index, start, ids in pieces
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return pack_best_fit(
        select_id_and_text(docs)
        .withColumn("text", to_utf8_bytes(col("text")))
        .mapInArrow(build_piece_metadata, PIECE_SCHEMA),
        capacity,
    )


def pack_best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each item a ``sequence_id`` and a contiguous ``offset``, overwriting those columns if present.

    Each ``length`` must be between 1 and ``capacity``. Ties are broken by a hash of the item, so
    reruns group the same items together.
    """
    item = struct("*")
    valid_length = when(
        col("length").between(1, capacity), col("length").cast("bigint")
    )
    indexed_df, num_remaining = stage_with_count(
        items.drop("sequence_id", "offset").select(
            item.alias("item"),
            valid_length.otherwise(
                raise_error(f"Every length must be 1 to {capacity}.")
            ).alias("size"),
            xxhash64(item).alias("tie"),
            monotonically_increasing_id().alias("place"),
        ),
        "pieces",
        lit(True),
    )
    # No two pieces over half the capacity can share a sequence, so each starts a new one with an even id.
    large_df = indexed_df.where(2 * col("size") > capacity).withColumn(
        "sequence_id", 2 * col("place")
    )
    packed_dfs = [
        large_df.select("item", "sequence_id", lit(0).cast("bigint").alias("offset"))
    ]
    small_df = indexed_df.where(2 * col("size") <= capacity).withColumn(
        "is_piece", lit(True)
    )
    gaps_df = large_df.selectExpr(
        f"{capacity} - size AS size", "tie", "place", "false AS is_piece", "sequence_id"
    )
    state_df = small_df.unionByName(gaps_df.where("size > 0"), allowMissingColumns=True)
    state_df = state_df.withColumn("offset", lit(None).cast("bigint"))

    num_opened = 0
    while True:
        sorted_df = state_df.orderBy(desc("size"), "is_piece", "tie", "place")
        with narrow_work(items.sparkSession, num_remaining):
            sorted_df = stage(
                sorted_df.withColumn("place", monotonically_increasing_id()), "packing"
            )
        packed_dfs.append(
            sorted_df.where("offset IS NOT NULL").select(
                "item", "sequence_id", "offset"
            )
        )
        pending_df = sorted_df.where("offset IS NULL").withColumn(
            "slice", shiftright("place", 33)
        )
        runs = _collect_runs(pending_df)
        sizes = [run.size for run in runs if run.is_piece]
        if not sizes:
            return reduce(DataFrame.unionByName, packed_dfs).select(
                "item.*", "sequence_id", "offset"
            )

        num_to_open = _count_sequences_to_open(runs, capacity)
        new_gaps_df = items.sparkSession.range(num_to_open).selectExpr(
            f"{capacity}L AS size",
            "false AS is_piece",
            f"id + {num_opened} AS tie",
            f"2 * (id + {num_opened}) + 1 AS sequence_id",
            "-1L AS slice",
            f"id - {num_to_open} AS place",
        )
        num_opened += num_to_open
        runs.insert(
            0,
            Row(
                slice=-1,
                size=capacity,
                is_piece=False,
                first=-num_to_open,
                rows=num_to_open,
            ),
        )
        num_remaining = sum(run.rows for run in runs)
        matched_df = _match_pieces_to_slots(
            pending_df.unionByName(new_gaps_df, allowMissingColumns=True),
            runs,
            max(sizes),
        )
        state_df = _fill_slots(matched_df, capacity).where(col("size") >= min(sizes))


def _collect_runs(sorted_df: DataFrame) -> list[Row]:
    """Collect runs of equal-size pieces or gaps in sort order: at most two per size, plus one per partition."""
    runs = sorted_df.groupBy("slice", "size", "is_piece").agg(
        F.min("place").alias("first"), count("*").alias("rows")
    )
    return sorted(runs.collect(), key=lambda run: run.first)


def _count_sequences_to_open(runs: Sequence[Row], capacity: int) -> int:
    """Return a lower bound on the new sequences needed for the pending pieces. Only this many are opened."""
    excess_tokens = accumulate(
        run.size * run.rows * (1 if run.is_piece else -1) for run in runs
    )
    piece_counts: Counter[int] = Counter()
    for run in runs:
        if run.is_piece:
            piece_counts[run.size] += run.rows
    max_size = max(piece_counts)
    slot_deficit = piece_counts[max_size] - sum(
        run.size // max_size * run.rows for run in runs if not run.is_piece
    )
    return max(
        0,
        -(-max(excess_tokens) // capacity),
        -(-slot_deficit // (capacity // max_size)),
    )


def _match_pieces_to_slots(
    df: DataFrame, runs: Sequence[Row], max_size: int
) -> DataFrame:
    """Assign each piece, in order, the ``sequence_id`` of the smallest available slot that fits, if any."""
    steps = [-1 if run.is_piece else max(1, run.size // max_size) for run in runs]
    depths = list(
        accumulate((step * run.rows for step, run in zip(steps, runs)), initial=0)
    )
    suffix_min_depths = list(accumulate(reversed(depths), min))[::-1]
    run_metadata = pa.Table.from_pylist(
        [
            {**run.asDict(), "step": step, "depth": depth, "floor": min_depth}
            for run, step, depth, min_depth in zip(
                runs, steps, depths, suffix_min_depths[1:]
            )
        ]
    )
    joined_df = df.join(
        broadcast(df.sparkSession.createDataFrame(run_metadata)),
        ["slice", "size", "is_piece"],
    )
    depth_before = expr("depth + (place - first) * step")
    top_level = when(col("is_piece"), depth_before).otherwise(
        depth_before + col("step")
    )
    # Later depths never drop below `floor`, so slots below it cannot be matched and need no rows.
    bottom_level = least(top_level, greatest(depth_before, "floor") + 1)
    slots_df = joined_df.select(
        *df.columns,
        posexplode(sequence(top_level, bottom_level)).alias("slot", "level"),
    )
    prev_sequence_id = lag("sequence_id").over(
        Window.partitionBy("level").orderBy("place")
    )
    return slots_df.withColumn(
        "sequence_id", coalesce("sequence_id", prev_sequence_id)
    ).where("slot = 0")


def _fill_slots(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Set the ``offset`` of each matched piece and subtract its length from the assigned gap."""
    window = Window.partitionBy("group").orderBy("place")
    piece_length = expr("if(is_piece, size, 0)")
    offset = (
        capacity
        - first("size").over(window)
        + F.sum(piece_length).over(window)
        - piece_length
    )
    used_length = F.sum(piece_length).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched_df.withColumn(
        "group", coalesce("sequence_id", -1 - col("place"))
    ).select(
        "item",
        when(col("is_piece"), col("size"))
        .otherwise(col("size") - used_length)
        .alias("size"),
        "tie",
        "place",
        "is_piece",
        "sequence_id",
        when(expr("is_piece AND sequence_id IS NOT NULL"), offset).alias("offset"),
    )
