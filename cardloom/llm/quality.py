"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's raw score (``merit``) is a weighted sum of its text features. The probability that one
document is preferred to another is the logistic function of their raw score difference. Pairs determine
scores only up to a constant, so the decision threshold is chosen afterwards, at a corpus quantile.
"""

from __future__ import annotations

import math
import operator
import string

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lit,
    xxhash64,
)

from cardloom.llm.marks import ADDRESS_COLUMNS, with_row_addresses, exclude_addresses
from cardloom.llm.text import select_id_and_text, map_texts
from cardloom.operators.joins import keyed_join
from cardloom.storage import stage, stage_with_cleanup

MAX_PAIRS = 20_000
RIDGE_PENALTY = 1e-3
# Bin width of the raw score histogram. Bounded features and the ridge penalty keep the bin count small.
RAW_SCORE_STEP = 1 / 256
# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_CLASS_MEMBERS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in BYTE_CLASSES], float
)


def score_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    drop_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train a quality model and score the full text of each document.

    Args:
        labels: ``doc_id`` and ``quality`` (1 good, 0 bad) for a subset of the documents. Null, invalid
            and conflicting labels are ignored.
        preferences: Pairs of document IDs in ``better`` and ``worse``. Defaults to pairing good and
            bad documents from ``labels``.
        drop_share: The raw score quantile below which documents are rejected. Defaults to the quantile
            that maximizes accuracy on ``labels``. Tied documents are kept together.
        max_pairs: Maximum number of training pairs, sampled by hash.

    Returns one row per input row: ``doc_id``, ``score`` (from 0 to 1, with 0.5 at the threshold) and
    ``accepted``. Null text is treated as empty. Rows with a null or duplicate ``doc_id`` are scored
    normally. Without usable training pairs, all rows score 0.5 and are accepted. Empty input returns
    no rows.
    """
    return _train_and_score(
        select_id_and_text(docs), labels, preferences, drop_share, max_pairs
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    preferences: DataFrame | None = None,
    drop_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return the rows accepted by :func:`score_quality`, with all columns unchanged."""
    addressed_docs = with_row_addresses(docs)
    scored = _train_and_score(
        select_id_and_text(addressed_docs, *ADDRESS_COLUMNS),
        labels,
        preferences,
        drop_share,
        max_pairs,
    )
    return exclude_addresses(addressed_docs, scored.filter("NOT accepted")).select(
        "row.*"
    )


def text_features(text: bytes) -> np.ndarray:
    """Extract composition and repetition features in the range [0, 1]. No word list is required."""
    words = text.lower().split()
    lines = text.splitlines()
    class_frequencies = (
        _CLASS_MEMBERS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(1, len(text))
    )
    text_stats = [
        (len(words) - len(set(words))) / max(1, len(words)),
        sum(map(operator.eq, words, words[1:])) / max(1, len(words) - 1),
        (len(lines) - len(set(lines))) / max(1, len(lines)),
        max(0.0, 1 - len(zstandard.compress(text, 1)) / max(1, len(text))),
        min(1.0, len(text) / max(1, len(words)) / 20),
        min(1.0, math.log1p(len(words)) / 12),
    ]
    return np.append(np.sqrt(class_frequencies), text_stats).astype(np.float32)


def fit_bradley_terry(
    differences: np.ndarray, ridge: float = RIDGE_PENALTY
) -> np.ndarray:
    """Fit weights by minimizing the L2-regularized mean logistic loss with Newton's method.

    Each row of ``differences`` is the better document's features minus the worse document's.
    """
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    for _ in range(50 if num_pairs else 0):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - differences.T @ error_prob / num_pairs
        hessian = (
            ridge * np.eye(num_features)
            + (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _train_and_score(
    texts: DataFrame,
    labels: DataFrame | None,
    preferences: DataFrame | None,
    drop_share: float | None,
    max_pairs: int,
) -> DataFrame:
    if labels is None and (preferences is None or drop_share is None):
        raise ValueError(
            "Without labels, both preferences and the share to drop are needed."
        )
    if drop_share is not None and not 0 <= drop_share < 1:
        raise ValueError("The share to drop must be at least 0 and below 1.")

    def compute_raw_scores() -> DataFrame:
        features = stage(
            map_texts(
                texts, lambda text: (text_features(text),), "features array<float>"
            ),
            "features",
        )
        pairs = (
            _sample_label_pairs(_with_quality_labels(features, labels), max_pairs)
            if preferences is None
            else preferences
        )
        weights = fit_bradley_terry(
            _sample_feature_differences(features, pairs, max_pairs)
        )
        return features.withColumn("merit", _weighted_sum(weights)).drop("features")

    raw_scores = stage_with_cleanup(texts.sparkSession, compute_raw_scores, "merits")
    threshold = _compute_score_threshold(
        _with_quality_labels(raw_scores, labels), drop_share
    )
    scored = raw_scores.withColumn(
        "score", 1 / (1 + exp(threshold - col("merit")))
    ).drop("merit")
    return scored.withColumn("accepted", col("score") >= 0.5)


def _with_quality_labels(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return df.withColumn("quality", lit(None).cast("int"))
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("int")
    ).filter("quality IN (0, 1)")
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        expr("if(min(quality) = max(quality), min(quality), NULL) AS quality")
    )
    return keyed_join(df, resolved_labels, "doc_id")


def _sample_label_pairs(labelled_docs: DataFrame, max_pairs: int) -> DataFrame:
    """Sample ``max_pairs`` random (good, bad) pairs from at most ``max_pairs`` documents per class."""
    ids = stage(
        labelled_docs.select("doc_id", "quality")
        .filter("quality IS NOT NULL")
        .distinct(),
        "labelled",
    )
    good_ids, bad_ids = (
        _sample_by_hash(ids.filter(col("quality") == label), max_pairs)[
            "doc_id"
        ].to_numpy()
        for label in (1, 0)
    )
    rng = np.random.default_rng(0)
    num_pairs = max_pairs if len(good_ids) and len(bad_ids) else 0
    pairs = pa.table(
        {
            "better": rng.choice(good_ids, num_pairs),
            "worse": rng.choice(bad_ids, num_pairs),
        }
    )
    return labelled_docs.sparkSession.createDataFrame(pairs)


def _sample_feature_differences(
    features: DataFrame, preferences: DataFrame, max_pairs: int
) -> np.ndarray:
    """Return feature differences (better minus worse) for sampled pairs, skipping pairs with an unknown ID."""
    pairs = _sample_by_hash(
        preferences.selectExpr(
            "bigint(better) AS better", "bigint(worse) AS worse"
        ).dropna(),
        max_pairs,
    )
    better_ids = pairs["better"].to_pylist()
    worse_ids = pairs["worse"].to_pylist()
    sampled_ids = features.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array({*better_ids, *worse_ids}, pa.int64())})
    )
    matched = (
        features.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features"))
        .toArrow()
    )
    vectors = dict(zip(matched[0].to_pylist(), matched[1].to_numpy()))
    differences = [
        vectors[better] - vectors[worse]
        for better, worse in zip(better_ids, worse_ids)
        if better in vectors and worse in vectors
    ]
    return np.array(differences, float).reshape(
        len(differences), len(text_features(b""))
    )


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64(*df.columns)).limit(size).toArrow()


def _weighted_sum(weights: np.ndarray) -> Column:
    return expr(
        " + ".join(
            f"features[{i}] * {weight!r}D" for i, weight in enumerate(weights.tolist())
        )
    )


def _compute_score_threshold(raw_scores: DataFrame, drop_share: float | None) -> float:
    """Return the raw score threshold at quantile ``drop_share``, midway between two non-empty histogram bins."""
    by_bin = raw_scores.groupBy(floor(col("merit") / RAW_SCORE_STEP).alias("step"))
    histogram = by_bin.agg(
        count("*"), count_if(col("quality") == 1), count_if(col("quality") == 0)
    ).collect()
    if not histogram:
        return 0.0
    bins, doc_counts, good_counts, bad_counts = np.array(sorted(histogram)).T
    share_below = (doc_counts.cumsum() - doc_counts) / doc_counts.sum()
    thresholds = np.append(bins[0], (bins[:-1] + 1 + bins[1:]) / 2) * RAW_SCORE_STEP
    if drop_share is None:
        gain = (bad_counts - good_counts).cumsum() - (bad_counts - good_counts)
        best_indices = np.flatnonzero(gain == gain.max())
        # Break ties in label accuracy by choosing the widest gap between non-empty bins.
        drop_share = (
            share_below[
                best_indices[np.diff(bins, prepend=bins[0])[best_indices].argmax()]
            ]
            if gain.max()
            else 0.0
        )
    return float(thresholds[share_below.searchsorted(drop_share, "right") - 1])
