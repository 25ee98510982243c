"""Segment cardholders by spending behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from cardloom.functions.measures import is_night
from cardloom.plans.enrichment import enrich
from cardloom.sinks.files import write_table
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path, stage

FEATURE_COLUMNS = ("row_count", "mean_amount", "online_share", "night_share")
# K-means converges to a local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 60
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.01


def user_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster cardholders with k-means on payment count, mean amount, online share and night share.

    Count and mean amount are log-transformed, and all four features are standardised. Each
    segment's raw and standardised feature means are written to ``segment_means``.
    """
    user_features = stage(
        _build_spending_features(SourceFolder(spark, source_dir)), "holders"
    )
    scaled = user_features.withColumn("point", _standardise_features(user_features))
    if user_features.isEmpty():
        assigned = scaled.withColumn("segment", lit(0))
    else:
        vectors = scaled.withColumn("features", array_to_vector("point"))
        assigned = _fit_best_kmeans(vectors, segments).transform(vectors)
    segment_means = assigned.groupBy("segment").agg(
        count("*").alias("holders"),
        *(avg(name).alias(name) for name in FEATURE_COLUMNS),
        array(*(avg(col("point")[i]) for i in range(len(FEATURE_COLUMNS)))).alias(
            "point"
        ),
    )
    write_table(segment_means, resolve_output_path(spark, output_dir, "segment_means"))
    return assigned.select("user_id", *FEATURE_COLUMNS, "segment")


def _build_spending_features(sources: SourceFolder) -> DataFrame:
    per_card = (
        sources[TRANSACTIONS]
        .filter("amount IS NOT NULL AND occurred_at IS NOT NULL")
        .groupBy("card_id")
        .agg(
            count("*").alias("rows"),
            F.sum(F.abs("amount")).alias("volume"),
            count_if(col("channel") == "online").alias("online"),
            count_if(is_night()).alias("night"),
        )
    )
    row_count = F.sum("rows")
    return (
        enrich(per_card, sources, ["user_id", "user_found"], even_keys=True)
        .filter("user_found")
        .groupBy("user_id")
        .agg(
            row_count.alias("row_count"),
            (F.sum("volume").cast("double") / row_count).alias("mean_amount"),
            (F.sum("online") / row_count).alias("online_share"),
            (F.sum("night") / row_count).alias("night_share"),
        )
    )


def _standardise_features(user_features: DataFrame) -> Column:
    """Return an array of features scaled to zero mean and unit variance. Constant features become 0."""
    features = [
        log1p("row_count"),
        log1p("mean_amount"),
        col("online_share"),
        col("night_share"),
    ]
    stats = user_features.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, stats)
        )
    )


def _fit_best_kmeans(vectors: DataFrame, segments: int) -> KMeansModel:
    """Fit one model per seed and return the one with the most non-empty clusters, then the lowest cost."""
    kmeans = KMeans(
        k=segments,
        initSteps=segments,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="segment",
    )
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(NUM_INITIALIZATIONS))
    return min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
