"""Exact deduplication by shuffling Golomb-coded fingerprints.

1. Each sender (a partition or part of one) sorts the short fingerprints of its texts. It Golomb-codes
   the distinct values and sends them to the owner of each hash range, at about three bytes per document.
2. Each owner returns bitmaps of the fingerprints received from more than one sender.
3. Only duplicate candidates (rows flagged in a bitmap or repeated within their sender) have their
   texts shuffled and compared byte for byte. False positives add run time but do not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    expr,
    lit,
    lower,
    regexp_replace,
    sha2,
    shiftright,
    substring,
    unhex,
)

from cardloom.llm import golomb
from cardloom.llm.marks import (
    ADDRESS_COLUMNS,
    BITMAP_SCHEMA,
    with_row_addresses,
    build_bitmap_words,
    filter_by_addresses,
    keep_priority,
    with_marks,
    exclude_addresses,
)
from cardloom.llm.text import WHITESPACE_CHARS, run_starts
from cardloom.operators.joins import keyed_join
from cardloom.storage import stage, stage_with_count

ROWS_PER_SENDER = 1 << 19
ROWS_PER_OWNER = 1 << 21
_DIGEST_BITS = 60
_LEDGER_SCHEMA = (
    "block bigint, place bigint, doc_id bigint, digest binary, "
    "sender bigint, rank bigint, repeated boolean, owner bigint, message binary"
)


def find_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Group documents whose texts are identical after collapsing each whitespace run to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalized text).

    Null text is treated as empty. Exactly one row per group is kept, even if its ``doc_id`` is duplicated.
    A null ``doc_id`` is kept only if the group has no non-null id. Empty input returns no rows.

    Args:
        spare_bits: Extra fingerprint bits. About one in ``2 ** spare_bits`` unique texts is shuffled
            as a false positive.
    """
    return _flag_duplicates(
        with_row_addresses(docs.select("doc_id", "text")), spare_bits
    ).drop(*ADDRESS_COLUMNS)


def drop_exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all columns unchanged."""
    indexed_df = with_row_addresses(docs)
    return exclude_addresses(
        indexed_df, _flag_duplicates(indexed_df, spare_bits).filter("NOT kept")
    ).select("row.*")


def _flag_duplicates(indexed_df: DataFrame, spare_bits: int) -> DataFrame:
    texts_df = indexed_df.select(*ADDRESS_COLUMNS, "doc_id", "text")
    hashed_df = texts_df.select(
        *ADDRESS_COLUMNS,
        "doc_id",
        unhex(sha2(_normalise_whitespace(), 256)).alias("digest"),
    )
    hashed_df, total = stage_with_count(hashed_df, "digests", lit(True))
    flagged_df = _flag_duplicate_candidates(
        hashed_df, total, min(_DIGEST_BITS, max(1, total.bit_length() + spare_bits))
    )
    unique_df = flagged_df.filter("NOT suspect").select(
        *ADDRESS_COLUMNS,
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    return unique_df.unionByName(
        _verify(filter_by_addresses(texts_df, flagged_df.filter("suspect")))
    )


def _normalise_whitespace() -> Column:
    """Collapse whitespace runs to one space. Single spaces, by far the most common case, are skipped."""
    return regexp_replace(
        coalesce("text", lit("")), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )


def _flag_duplicate_candidates(
    hashed_df: DataFrame, total: int, bits: int
) -> DataFrame:
    """Add a ``suspect`` column flagging rows that share the first ``bits`` bits of ``digest`` with another row."""
    num_owners = max(
        hashed_df.sparkSession.sparkContext.defaultParallelism,
        -(-total // ROWS_PER_OWNER),
    )
    digest_prefix = conv(substring(F.hex("digest"), 1, _DIGEST_BITS // 4), 16, 10).cast(
        "bigint"
    )
    build_messages = partial(
        _build_sender_messages,
        owner_range=-(-(1 << bits) // num_owners),
        sender_rows=ROWS_PER_SENDER,
    )
    fingerprints_df = hashed_df.withColumn(
        "fingerprint", shiftright(digest_prefix, _DIGEST_BITS - bits)
    )
    ranked_df = stage(
        fingerprints_df.mapInArrow(build_messages, _LEDGER_SCHEMA), "ledger"
    )
    messages = ranked_df.filter("message IS NOT NULL").select(
        "owner", "sender", "rank", "message"
    )
    marked_df = with_marks(
        ranked_df,
        messages.groupBy("owner").applyInArrow(_build_duplicate_bitmaps, BITMAP_SCHEMA),
        "sender",
        "rank",
    )
    return marked_df.withColumn("suspect", expr("marked OR repeated"))


def _build_sender_messages(
    batches: Iterator[pa.RecordBatch], owner_range: int, sender_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rank each sender's rows by fingerprint and store each owner's message on the first row in its range."""
    for chunk_index, chunk in enumerate(_coalesce_batches(batches, sender_rows)):
        chunk = chunk.sort_by("fingerprint")
        fingerprints = chunk["fingerprint"].to_numpy()
        is_run_start = run_starts(fingerprints)
        owners = fingerprints // owner_range
        ranks = is_run_start.cumsum() - 1
        owner_starts = np.flatnonzero(run_starts(owners))
        messages: list[bytes | None] = [None] * len(chunk)
        for start, values in zip(
            owner_starts,
            np.split(fingerprints[is_run_start] % owner_range, ranks[owner_starts[1:]]),
        ):
            messages[start] = golomb.encode(values)
        sender_columns = {
            "sender": np.full(
                len(chunk), chunk_index << 31 | TaskContext.get().partitionId()
            ),
            "rank": ranks,
            "repeated": np.bincount(ranks)[ranks] > 1,
            "owner": owners,
            "message": pa.array(messages, pa.binary()),
        }
        yield from pa.table(
            {name: chunk[name] for name in chunk.column_names[:-1]} | sender_columns
        ).to_batches(1 << 16)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build bitmaps, indexed by sender and rank, of the fingerprints that one owner received more than once."""
    decoded = [golomb.decode(message) for message in messages["message"].to_pylist()]
    counts = np.array([len(values) for values in decoded])
    _, inverse_indices, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    is_duplicate = sender_counts[inverse_indices] > 1
    ranks = np.arange(len(is_duplicate)) + np.repeat(
        messages["rank"].to_numpy() - counts.cumsum() + counts, counts
    )
    return build_bitmap_words(
        np.repeat(messages["sender"].to_numpy(), counts)[is_duplicate],
        ranks[is_duplicate],
    )


def _verify(suspects: DataFrame) -> DataFrame:
    """Verify duplicate candidates by grouping on the full normalized text. Skewed join keys are salted."""
    suspects = suspects.withColumn("text", _normalise_whitespace())
    suspects = stage(suspects.withColumn("text_sha256", sha2("text", 256)), "suspects")
    groups_df = suspects.groupBy("text_sha256", col("text").alias("group_text")).agg(
        F.min(keep_priority()).alias("keeper"), count("*").alias("group_size")
    )
    return (
        keyed_join(suspects, stage(groups_df, "groups"), "text_sha256", "inner")
        .filter("text = group_text")
        .select(
            *ADDRESS_COLUMNS,
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (keep_priority() == col("keeper")).alias("kept"),
            "text_sha256",
        )
    )
