"""Impute merchant categories that the MCC lookup cannot resolve."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, floor, min_by, struct

from cardloom.functions.measures import is_before
from cardloom.operators.fusion import fuse
from cardloom.operators.lookups import Lookup
from cardloom.operators.sizing import with_measured_size
from cardloom.plans.enrichment import enrich
from cardloom.plans.models.features import log_amount
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import stage

# Predictors in fallback order, most informative first.
PREDICTOR_COLUMNS = ("merchant_id", "pattern")


def mcc_predict(
    spark: SparkSession, source_dir: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Train on rows before ``cutoff`` that have a known MCC, and predict the MCC of all other rows.

    Predicts the merchant's most frequent code. Unseen merchants fall back to the most frequent code
    for the row's channel and amount bucket, then to the most frequent code overall. ``confidence`` is
    that code's share of the group's training rows, discounted for small samples.
    """
    sources = SourceFolder(spark, source_dir)
    enriched = enrich(sources[TRANSACTIONS], sources, ["mcc_found"]).withColumns(
        {
            "code_known": col("mcc_found") & (col("mcc") != ""),
            "pattern": concat_ws("/", "channel", floor(log_amount())),
        }
    )
    is_training = col("code_known") & is_before("occurred_at", cutoff)
    mcc_counts = stage(
        enriched.filter(is_training).groupBy(*PREDICTOR_COLUMNS, "mcc").count(), "votes"
    )
    lookups = []
    for predictor in PREDICTOR_COLUMNS:
        majority_codes = with_measured_size(
            _get_majority_codes(mcc_counts, predictor), "winners"
        )
        lookups.append(
            Lookup(
                predictor,
                majority_codes,
                predictor,
                predictor,
                columns={"guess": f"by_{predictor}"},
                repeats="unique",
            )
        )
    prediction = coalesce(
        *(f"by_{predictor}" for predictor in PREDICTOR_COLUMNS),
        _get_majority_codes(mcc_counts).scalar(),
    )
    predicted = fuse(enriched.filter(~is_training), lookups).withColumn(
        "guess", prediction
    )
    return predicted.select("line_no", "merchant_id", "mcc", "code_known", "guess.*")


def _get_majority_codes(mcc_counts: DataFrame, *group_columns: str) -> DataFrame:
    """Return the most frequent MCC per group, or overall without ``group_columns``. Ties go to the smaller code."""
    per_code = mcc_counts.groupBy(*group_columns, "mcc").agg(
        F.sum("count").alias("votes")
    )
    prediction = struct(
        min_by("mcc", struct(-col("votes"), "mcc")).alias("predicted_mcc"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )
    return per_code.groupBy(*group_columns).agg(prediction.alias("guess"))
