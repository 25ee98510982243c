"""Train and apply a fraud scoring model on enriched transactions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    exp,
    hour,
    least,
    lit,
    struct,
    when,
)

from cardloom.functions.measures import is_before, has_known_label, is_fraud, is_night
from cardloom.operators.fusion import fuse
from cardloom.operators.lookups import Lookup
from cardloom.plans.enrichment import enrich
from cardloom.plans.models.features import log_amount
from cardloom.sinks.files import write_table
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import child, resolve_output_path, stage

log = logging.getLogger(__name__)

PAYMENT_COLUMNS = ("occurred_at", "amount", "channel", "merchant_id", "city", "status")
TRANSACTION_COLUMNS = ("line_no", "id", "card_id", "mcc", *PAYMENT_COLUMNS)
LOOKUP_COLUMNS = ("user_id", "card_type", "user_city", "mcc_description")
# A profile of historical aggregates is built for each of these keys.
PROFILE_KEYS = ("merchant_id", "mcc_description", "user_id")
# Pseudo-counts of frauds and payments that smooth each profile towards the global mean.
PRIOR_FRAUDS = 1.0
PRIOR_PAYMENTS = 5.0
# Caps the amount feature at the log of about 22,000.
MAX_LOG_AMOUNT = 10.0
REGULARISATION = 0.001


@dataclass(frozen=True, eq=False)
class FraudModel:
    """Logistic regression on payment features and merchant, category and cardholder profiles."""

    classifier: LogisticRegressionModel
    profiles: Mapping[str, DataFrame]

    @classmethod
    def train(cls, df: DataFrame, path: str) -> FraudModel:
        """Fit the model on enriched rows whose ``is_fraud`` is 0 or 1, and save it under ``path``."""
        fraud_rate, mean_log_amount = (
            value or 0.0
            for value in df.agg(avg("is_fraud"), avg(_capped_log_amount())).first()
        )
        row_contribution = {
            "payments": lit(1.0),
            "frauds": col("is_fraud").cast("double"),
            "expected_frauds": lit(fraud_rate),
            "excess_size": coalesce(_capped_log_amount() - mean_log_amount, lit(0.0)),
        }
        sums = struct(
            *(F.sum(value).alias(name) for name, value in row_contribution.items())
        )
        profiles = {
            key: write_table(
                df.groupBy(key).agg(sums.alias("profile")),
                child(path, f"{key}_profiles"),
            )
            for key in PROFILE_KEYS
        }
        # Leave-one-out encoding: exclude each training row from its own profiles to avoid target leakage.
        features = _build_features(without=row_contribution)
        train_df = _with_profiles(df, profiles).select(
            "is_fraud", array(*features).alias("features")
        )
        # Add one all-zero example per class so the fit is defined even when a class is missing.
        dummy_df = df.sparkSession.range(0, 2, numPartitions=1).select(
            "id", array_repeat(lit(0.0), len(features))
        )
        train_df = train_df.union(dummy_df).withColumn(
            "features", array_to_vector("features")
        )
        classifier = LogisticRegression(
            labelCol="is_fraud", regParam=REGULARISATION, tol=1e-4
        ).fit(train_df)
        classifier.write().overwrite().save(child(path, "classifier"))
        return cls(classifier, profiles)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load the model that :meth:`train` saved under ``path``."""
        profiles = {
            key: spark.read.parquet(child(path, f"{key}_profiles"))
            for key in PROFILE_KEYS
        }
        return cls(LogisticRegressionModel.load(child(path, "classifier")), profiles)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability to enriched rows as ``score``. Does not read labels."""
        weighted = (
            float(weight) * feature
            for weight, feature in zip(self.classifier.coefficients, _build_features())
        )
        log_odds = sum(weighted, lit(self.classifier.intercept))
        return _with_profiles(df, self.profiles).select(
            *df.columns, (1 / (1 + exp(-log_odds))).alias("score")
        )


def fraud_score_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 5, 1),
) -> DataFrame:
    """Train on rows before ``cutoff`` that have a known label, save the model, and score all later rows.

    Rows with a null timestamp are also scored. Logs the ROC AUC of the scored rows.
    """
    sources = SourceFolder(spark, source_dir)
    enriched = enrich(
        sources[TRANSACTIONS].select(*TRANSACTION_COLUMNS),
        sources,
        ["target", *LOOKUP_COLUMNS],
    )
    enriched = stage(
        enriched.withColumn(
            "is_fraud", when(has_known_label(), is_fraud().cast("int"))
        ),
        "fused",
    )
    before_cutoff = is_before("occurred_at", cutoff)
    model = FraudModel.train(
        enriched.filter(before_cutoff & has_known_label()),
        resolve_output_path(spark, output_dir, "fraud_model"),
    )
    scored = model.score(enriched.filter(~before_cutoff)).select(
        "line_no", "id", "is_fraud", "score"
    )
    scored = write_table(scored, resolve_output_path(spark, output_dir, "fraud_scores"))
    log.info("Area under the ROC curve on the scored rows: %s.", area_under_roc(scored))
    return scored


def score_with_saved_model(
    spark: SparkSession, source_dir: str, model_path: str
) -> DataFrame:
    """Score every transaction using the ``fraud_model`` directory saved by ``fraud_score_model``."""
    sources = SourceFolder(spark, source_dir)
    enriched = enrich(
        sources[TRANSACTIONS].select(*TRANSACTION_COLUMNS), sources, LOOKUP_COLUMNS
    )
    return (
        FraudModel.load(spark, model_path)
        .score(enriched)
        .select("line_no", "id", "score")
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``score`` on rows with a non-null ``is_fraud``, or None if a class is missing."""
    labelled = scored.filter("is_fraud IS NOT NULL")
    if labelled.select("is_fraud").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="is_fraud"
    ).evaluate(labelled)


def _capped_log_amount() -> Column:
    return when(col("amount").isNotNull(), least(log_amount(), lit(MAX_LOG_AMOUNT)))


def _with_profiles(df: DataFrame, profiles: Mapping[str, DataFrame]) -> DataFrame:
    lookups = [
        Lookup(
            key,
            profile,
            key,
            key,
            columns={"profile": f"{key}_profile"},
            repeats="unique",
        )
        for key, profile in profiles.items()
    ]
    return fuse(df, lookups)


def _build_features(without: Mapping[str, Column] | None = None) -> list[Column]:
    """Build the feature columns, filling nulls with 0. ``without`` is subtracted from every profile."""

    def get_profile_stat(key: str, name: str) -> Column:
        return col(f"{key}_profile")[name] - (without[name] if without else 0)

    features = [
        _capped_log_amount(),
        col("amount").isNull(),
        col("amount") < 0,
        is_night(),
        F.abs(hour("occurred_at") - 14),
        col("channel").isin("online", "ONLINE"),
        col("status") == "declined",
        col("city") != col("user_city"),
        col("card_type") == "prepaid",
    ]
    for key in PROFILE_KEYS:
        features.append(
            F.log(
                (get_profile_stat(key, "frauds") + PRIOR_FRAUDS)
                / (get_profile_stat(key, "expected_frauds") + PRIOR_FRAUDS)
            )
        )
        features.append(
            get_profile_stat(key, "excess_size")
            / (get_profile_stat(key, "payments") + PRIOR_PAYMENTS)
        )
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
