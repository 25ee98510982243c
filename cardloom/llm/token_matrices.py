"""Pack token ids into training sequences using best-fit-decreasing with a segment tree.

Each task packs its documents in blocks of a few thousand sequences. At that size, padding overhead is
close to that of packing the whole corpus at once, and tokens are never shuffled.

The output is Parquet with one row per sequence. ``input_ids`` and ``position_ids`` are fixed-width
little-endian binary, so :func:`read_matrices` can load either column of a file as a matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.llm.text import select_id_and_text, to_utf8_bytes
from cardloom.llm.tokenizer import load_encoder, tokenize_into_pieces

SEQUENCE_SCHEMA = (
    "id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, starts array<bigint>"
)
_SEQUENCES_PER_BATCH = 512


def pack_token_ids(
    docs: DataFrame,
    eos_id: int,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
    block_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize, split and pack all documents into sequences of ``capacity`` token ids.

    ``eos_id`` is appended to each document. Long documents are split into pieces rather than
    truncated. A task holds about ``block_tokens`` ids plus one document in memory at a time.

    Returns one row per sequence:
        sequence_id: Unique, but not consecutive.
        id_bytes: Bytes per unsigned integer in the next two columns: 2, or 4 if ids or positions need it.
        input_ids: ``capacity`` token ids, padded with ``eos_id``.
        position_ids: ``capacity`` positions, which restart at 0 for each segment and are 0 in the padding.
        cu_seqlens: 0 followed by each segment's end offset; padding starts at the last offset.
        doc_ids, starts: Each segment's document id and token offset within that document.

    A null or empty text produces only ``eos_id``. Every row is packed, even if its ``doc_id`` is null
    or duplicated. Pieces of equal length are packed in ``doc_id`` order. Empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    encoder = load_encoder(docs.sparkSession, tokenizer_file)
    id_dtype = (
        "<u2"
        if max(encoder.vocabulary_size, eos_id + 1, capacity) <= 1 << 16
        else "<u4"
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for piece in tokenize_into_pieces(
                batch, encoder, eos_id, capacity, id_dtype
            )
        )
        for block in _group_into_blocks(pieces, block_tokens):
            block.sort(key=lambda piece: (piece[0] is None, piece[0] or 0, piece[1]))
            bins = best_fit_decreasing([len(ids) for *_, ids in block], capacity)
            for start in range(0, len(bins), _SEQUENCES_PER_BATCH):
                batch_bins = bins[start : start + _SEQUENCES_PER_BATCH]
                rows = [
                    _build_sequence([block[i] for i in indices], capacity, eos_id)
                    for indices in batch_bins
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    sequences = (
        select_id_and_text(docs)
        .withColumn("text", to_utf8_bytes(col("text")))
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_token_matrices(sequences: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of :func:`pack_token_ids` to ``output_dir``, which must not exist, and read it back.

    Spark commits the files, so task retries do not leave duplicates.
    """
    sequences.write.option("parquet.enable.dictionary", "false").parquet(
        output_dir, compression="zstd"
    )
    return sequences.sparkSession.read.schema(sequences.schema).parquet(output_dir)


def read_matrices(
    path: str, batch_size: int = 1024
) -> Iterator[dict[str, np.ndarray | list[np.ndarray]]]:
    """Read one file without Spark, yielding batches of id and position matrices with per-row ``cu_seqlens``."""
    for batch in pq.ParquetFile(path).iter_batches(batch_size):
        id_dtype = f"<u{batch['id_bytes'][0]}"
        matrices = {
            name: np.frombuffer(b"".join(batch[name].to_pylist()), id_dtype).reshape(
                len(batch), -1
            )
            for name in ("input_ids", "position_ids")
        }
        yield matrices | {
            "cu_seqlens": list(batch["cu_seqlens"].to_numpy(zero_copy_only=False))
        }


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Place items, longest first, in the tightest bin that fits, and return each bin's indices into ``lengths``."""
    bins: list[list[int]] = []
    capacity_tree = _BinCapacityTree(capacity)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        bin_items, free_space = capacity_tree.take_tightest(lengths[index]) or (
            [],
            capacity,
        )
        if not bin_items:
            bins.append(bin_items)
        bin_items.append(index)
        capacity_tree.put(bin_items, free_space - lengths[index])
    return bins


class _BinCapacityTree:
    """A segment tree of bins keyed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.leaves)
        self.bins: dict[int, list[list[int]]] = {}

    def put(self, bin_items: list[int], free_space: int) -> None:
        if free_space:
            self.bins.setdefault(free_space, []).append(bin_items)
            self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[list[int], int] | None:
        if self.most[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < length)
        free_space = node - self.leaves
        bin_items = self.bins[free_space].pop()
        if not self.bins[free_space]:
            self._set(free_space, 0)
        return bin_items, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self.leaves + free_space
        while node and self.most[node] != value:
            self.most[node] = value
            value = max(value, self.most[node ^ 1])
            node //= 2


def _group_into_blocks(
    pieces: Iterable[tuple], block_tokens: int
) -> Iterator[list[tuple]]:
    block, token_count = [], 0
    for piece in pieces:
        block.append(piece)
        token_count += len(piece[-1])
        if token_count >= block_tokens:
            yield block
            block, token_count = [], 0
    yield block


def _build_sequence(segments: Sequence[tuple], capacity: int, pad_id: int) -> tuple:
    doc_ids, _, starts, token_arrays = zip(*segments)
    id_dtype = token_arrays[0].dtype
    input_ids = np.full(capacity, pad_id, id_dtype)
    position_ids = np.zeros(capacity, id_dtype)
    cu_seqlens = [0]
    for token_ids in token_arrays:
        span = slice(cu_seqlens[-1], cu_seqlens[-1] + len(token_ids))
        input_ids[span], position_ids[span] = token_ids, np.arange(len(token_ids))
        cu_seqlens.append(span.stop)
    return (
        id_dtype.itemsize,
        input_ids.tobytes(),
        position_ids.tobytes(),
        cu_seqlens,
        doc_ids,
        starts,
    )
