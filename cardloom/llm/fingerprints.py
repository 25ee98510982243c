"""Scaled MinHash fingerprints that retain every shingle hash below a fixed fraction of the hash range.

All documents sample the same shingles, so fingerprint size grows with text length. Unlike fixed-size
sketches, this supports containment queries such as finding a paragraph in a book. It also makes the
fingerprint of a collection the union of its document fingerprints.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    try_divide,
)

from cardloom.llm.text import (
    HASH_RANGE,
    SHINGLE_WORDS,
    select_id_and_text,
    shingle_hashes,
    to_utf8_bytes,
)
from cardloom.operators.joins import keyed_join
from cardloom.storage import stage

SCALE = 8


def fingerprint(text: Column, scale: int = SCALE, width: int = SHINGLE_WORDS) -> Column:
    """Return sorted hashes for about one in ``scale`` of the distinct ``width``-word shingles of ``text``.

    Words are compared after ASCII lowercasing. If no hash is within the cutoff, the smallest one is
    retained, so the fingerprint is empty only when the text is null or has no words.
    """
    max_hash = _max_retained_hash(scale)

    @arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        hash_arrays = (shingle_hashes(text.as_py(), width) for text in texts)
        retained = [
            hashes[: max(1, hashes.searchsorted(max_hash, "right"))].copy()
            for hashes in hash_arrays
        ]
        return pa.array(retained, pa.list_(pa.int64()))

    return sketch(to_utf8_bytes(text))


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the :func:`fingerprint` of each document's full text.

    Produces one row per input row, including null and duplicate IDs. Empty input returns no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", fingerprint(col("text"), scale, width).alias("fingerprint")
    )


def resemblance(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their fingerprints; 1 if both are empty."""
    overlap = size(array_intersect(one, other))
    return coalesce(try_divide(overlap, size(one) + size(other) - overlap), lit(1.0))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; 1 if ``part`` is empty."""
    return coalesce(
        try_divide(size(array_intersect(part, whole)), size(part)), lit(1.0)
    )


def merge(one: Column, other: Column, scale: int = SCALE) -> Column:
    """Return the exact fingerprint of the union of both shingle sets, at the same or a coarser ``scale``."""
    max_hash = _max_retained_hash(scale)
    return F.filter(
        sort_array(array_union(one, other)),
        lambda value, index: (value <= max_hash) | (index == 0),
    )


def as_hex(hashes: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def containment_in_collection(
    fingerprints: DataFrame, collection: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and the :func:`containment` of each fingerprint in the union of ``collection``.

    Both inputs come from :func:`fingerprint_documents`. The union stays distributed as a table of
    hashes, so the collection can be any size. Produces one row per row of ``fingerprints``.
    """
    collection_hashes = (
        collection.select(explode("fingerprint").alias("hash"))
        .distinct()
        .withColumn("found", lit(True))
    )
    indexed = stage(
        fingerprints.select(
            "doc_id", "fingerprint", monotonically_increasing_id().alias("row")
        ),
        "rows",
    )
    hashes = indexed.select("row", "doc_id", explode_outer("fingerprint").alias("hash"))
    match_ratio = coalesce(try_divide(count("found"), count("hash")), lit(1.0))
    joined = keyed_join(hashes, stage(collection_hashes, "collection"), "hash")
    return (
        joined.groupBy("row", "doc_id")
        .agg(match_ratio.alias("containment"))
        .drop("row")
    )


def _max_retained_hash(scale: int) -> int:
    if scale < 1:
        raise ValueError("The scale must be at least 1.")
    return HASH_RANGE // scale - 1
