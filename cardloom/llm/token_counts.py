"""Exact token counts, as a histogram of encoded lengths with its suffix sums.

The corpus is tokenized once. Totals, quantiles and token counts after truncation at any context limit
are then derived from the histogram, which has fewer than ``sqrt(2 * total_tokens)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
)

from cardloom.llm.text import select_id_and_text, map_texts
from cardloom.llm.tokenizer import load_encoder
from cardloom.storage import stage

# Suffix sums are computed per length band, then across bands (at most 2 ** 19, as a text is under 2 ** 31 bytes).
BAND_BITS = 12


def length_histogram(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, without adding special tokens.

    Columns:
        documents: The number of documents with this length.
        documents_from, tokens_from: Document and token counts for documents of at least this length.
        total_documents, total_tokens: Document and token counts for the whole corpus.
        previous_length: The next smaller length in the histogram; null for the smallest.
        quantile: The fraction of documents of at most this length.
        truncated_tokens: The total token count if every document is truncated to this length.

    A null or empty text has length 0. Every row is counted regardless of its ``doc_id``, including
    duplicates. Empty input produces no rows, here and in the functions below.
    """
    encoder = load_encoder(docs.sparkSession, tokenizer_file)
    lengths = map_texts(
        select_id_and_text(docs).select("text"),
        lambda text: (len(encoder.encode(text)),),
        "length bigint",
    )
    counts = stage(
        lengths.groupBy("length").agg(count("*").alias("documents")), "lengths"
    )
    counts = counts.selectExpr(
        "*", "length * documents AS tokens", f"shiftright(length, {BAND_BITS}) AS band"
    )

    cross_band_window = Window.orderBy(desc("band"))
    total_window = cross_band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = ("documents", "tokens")
    bands = counts.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in metrics), F.max("length").alias("top")
    )
    band_offsets = bands.select(
        "band",
        *(
            (F.sum(name).over(cross_band_window) - col(name)).alias(f"later_{name}")
            for name in metrics
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in metrics),
        lead("top").over(cross_band_window).alias("earlier_length"),
    )
    per_band_window = Window.partitionBy("band").orderBy(desc("length"))
    suffix_sums = counts.join(band_offsets, "band").select(
        "length",
        "documents",
        *(
            (F.sum(name).over(per_band_window) + col(f"later_{name}")).alias(
                f"{name}_from"
            )
            for name in metrics
        ),
        "total_documents",
        "total_tokens",
        coalesce(lead("length").over(per_band_window), "earlier_length").alias(
            "previous_length"
        ),
    )
    return suffix_sums.selectExpr(
        "*",
        "(total_documents - documents_from + documents) / total_documents AS quantile",
        "total_tokens - tokens_from + length * documents_from AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``kept_tokens``, ``lost_tokens`` and ``documents_cut`` for each non-negative context ``limit``."""
    is_longest = col("documents") == col("documents_from")
    matching_limits = F.filter(
        lit(sorted(set(limits))).cast("array<bigint>"),
        lambda limit: (limit > coalesce("previous_length", lit(-1)))
        & ((limit <= col("length")) | is_longest),
    )
    lost_tokens = greatest(
        expr("tokens_from - least(`limit`, length) * documents_from"), lit(0)
    )
    return histogram.withColumn("limit", explode(matching_limits)).select(
        "limit",
        (col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        expr("documents_from - if(`limit` >= length, documents, 0) AS documents_cut"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``) in [0, 1], return the smallest ``length`` whose empirical CDF reaches it."""
    previous_quantile = expr(
        "if(previous_length IS NULL, -1, (total_documents - documents_from) / total_documents)"
    )
    requested_probs = lit(sorted(set(map(float, probabilities)))).cast("array<double>")
    matching_probs = F.filter(
        requested_probs,
        lambda prob: (prob > previous_quantile) & (prob <= col("quantile")),
    )
    return histogram.select(explode(matching_probs).alias("share"), "length")
