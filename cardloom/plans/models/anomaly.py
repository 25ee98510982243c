"""Unsupervised anomaly scoring of transactions against cardholder profiles."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
)

from cardloom.operators.joins import keyed_join
from cardloom.plans.enrichment import enrich
from cardloom.plans.models.features import (
    CHANNEL_CLASSES,
    DAYPARTS,
    channel_class,
    daypart,
    log_amount,
)
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import stage

# Categorical features counted per cardholder, mapped to their number of classes.
BEHAVIOUR_FEATURES = {"daypart": DAYPARTS, "channel": CHANNEL_CLASSES}
# Smooth each cardholder's profile with this many pseudo-observations from the global distribution.
PRIOR_PAYMENTS = 10.0
MIN_VARIANCE = 1e-4


def transaction_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its cardholder by amount, time of day and channel.

    The score is the sum of the three features' surprisals (negative log-probabilities). Amounts are scored
    on the upper tail only, and a missing amount or time contributes zero. Sparse profiles are smoothed
    towards the global distribution, which is used on its own for rows without a cardholder.
    """
    sources = SourceFolder(spark, source_dir)
    features = {"size": log_amount(), "daypart": daypart(), "channel": channel_class()}
    transactions = enrich(
        sources[TRANSACTIONS].withColumns(features), sources, ["user_id"]
    )
    transactions = stage(
        transactions.select("line_no", "id", "user_id", *features), "payments"
    )

    aggregates = {
        "sizes": count("size"),
        "size_sum": F.sum("size"),
        "size_squares": F.sum(col("size") ** 2),
    }
    for feature, num_classes in BEHAVIOUR_FEATURES.items():
        aggregates[f"{feature}s"] = count(feature)
        aggregates.update(
            {
                f"{feature}_{index}": count_if(col(feature) == index)
                for index in range(num_classes)
            }
        )
    holder_stats = stage(
        transactions.groupBy("user_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        "habits",
    )
    global_stats = (
        holder_stats.agg(*(F.sum(name).alias(name) for name in aggregates))
        .fillna(0)
        .first()
    )

    profiles = holder_stats.select(
        "user_id", _build_holder_profile(col, global_stats).alias("usual")
    )
    default_profile = _build_holder_profile(lambda name: lit(0), global_stats)
    with_profiles = keyed_join(transactions, profiles, "user_id").withColumn(
        "usual", coalesce("usual", default_profile)
    )
    surprisals = [
        _amount_surprisal(),
        *(get(f"usual.{feature}", feature) for feature in BEHAVIOUR_FEATURES),
    ]
    score = sum(coalesce(surprisal, lit(0.0)) for surprisal in surprisals)
    return with_profiles.select("line_no", "id", "user_id", score.alias("score"))


def _build_holder_profile(
    get_holder_stat: Callable[[str], Column], global_stats: Row
) -> Column:
    """Build a smoothed cardholder profile: log-amount mean and variance, and each feature class's surprisal."""

    def compute_smoothed_means(stat_names: list[str], count_name: str) -> list[Column]:
        prior_weight = PRIOR_PAYMENTS / max(global_stats[count_name], 1)
        smoothed_count = get_holder_stat(count_name) + PRIOR_PAYMENTS
        return [
            (get_holder_stat(name) + prior_weight * global_stats[name]) / smoothed_count
            for name in stat_names
        ]

    mean, mean_square = compute_smoothed_means(["size_sum", "size_squares"], "sizes")
    variance = greatest(mean_square - mean**2, lit(MIN_VARIANCE))
    surprisals = []
    for feature, num_classes in BEHAVIOUR_FEATURES.items():
        names = [f"{feature}_{index}" for index in range(num_classes)]
        surprisals.append(
            array(
                *(-log(prob) for prob in compute_smoothed_means(names, f"{feature}s"))
            ).alias(feature)
        )
    return struct(mean.alias("mean"), variance.alias("variance"), *surprisals)


def _amount_surprisal() -> Column:
    """Return the upper-tail surprisal of the log amount under the cardholder's fitted logistic distribution."""
    scaled_z_score = (
        (col("size") - col("usual.mean"))
        / sqrt("usual.variance")
        * (math.pi / math.sqrt(3))
    )
    # Numerically stable softplus: computes ln(1 + exp(scaled_z_score)) without overflow.
    return greatest(scaled_z_score, lit(0.0)) + log1p(exp(-F.abs(scaled_z_score)))
