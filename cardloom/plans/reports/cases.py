"""Fraud cases per card and point-in-time fraud history per payment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from cardloom.functions.measures import (
    is_approved,
    has_known_label,
    is_fraud,
    sum_money,
)
from cardloom.operators.joins import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_by_column,
    keyed_join,
)
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.running import max_before, min_after, running_sum, with_running
from cardloom.operators.sizing import with_measured_size
from cardloom.plans.enrichment import get_latest_payments, enrich
from cardloom.sources.catalog import LABELS, LINE_NO
from cardloom.sources.folder import SourceFolder
from cardloom.storage import stage

VERDICT_COUNTS = ("decided", "frauds")

_LABEL_EVENT_KEY = (LABELS.key, "labelled_at")


def fraud_cases(spark: SparkSession, source_dir: str, gap_hours: int = 72) -> DataFrame:
    """Sessionise each card's fraudulent payments into cases, with the loss and the count pending review.

    Consecutive frauds at most ``gap_hours`` apart belong to the same case. ``loss`` sums the approved
    frauds, and ``undecided_count`` counts the card's payments during the case that have no known label.
    Payments are deduplicated to their latest version.
    """
    sources = SourceFolder(spark, source_dir)
    payments = get_latest_payments(
        sources, "card_id", "occurred_at", "amount", "status"
    )
    payments = stage(payments.dropna(subset=["card_id", "occurred_at"]), "payments")
    card_events = (
        enrich(payments, sources, ["target", "labelled_at"])
        .filter(is_fraud() | ~has_known_label().eqNullSafe(True))
        .groupBy("card_id", "occurred_at")
        .agg(
            count_if(is_fraud()).alias("frauds"),
            count_if(~is_fraud()).alias("undecided"),
            F.sum(when(is_fraud() & is_approved(), col("amount"))).alias("loss"),
            F.min(when(is_fraud(), col("labelled_at"))).alias("reported_at"),
        )
    )
    window_args = (["card_id"], ["occurred_at"])
    max_gap = timedelta(hours=gap_hours)
    has_fraud = col("frauds") > 0
    fraud_time = when(has_fraud, col("occurred_at"))
    card_events = with_running(
        card_events,
        *window_args,
        {"previous": max_before(fraud_time), "next": min_after(fraud_time)},
    )
    continues_case = (
        coalesce(fraud_time, "next") <= col("previous") + max_gap
    ).eqNullSafe(True)
    case_events = card_events.filter(has_fraud | continues_case)
    cases = (
        with_running(
            case_events,
            *window_args,
            {"case_no": running_sum((~continues_case).cast("int"))},
        )
        .groupBy("card_id", col("case_no").cast("int").alias("case_no"))
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            F.sum("frauds").alias("fraud_count"),
            sum_money("loss").alias("loss"),
            F.min("reported_at").alias("reported_at"),
            F.sum("undecided").alias("undecided_count"),
        )
    )
    enriched = enrich(stage(cases, "cases"), sources, ["user_id"], even_keys=True)
    return enriched.select("card_id", "case_no", "user_id", *cases.columns[2:])


def known_fraud_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add point-in-time counts of known-label and fraudulent payments for each payment's card and merchant.

    Only earlier payments count, each with its latest label from strictly before the current payment,
    so the counts can be used as training features without data leakage. Labels are converted to deltas
    and accumulated with a running sum per card and per merchant, which avoids a self-join.
    """
    sources = SourceFolder(spark, source_dir)
    payments = stage(
        get_latest_payments(sources, "card_id", "merchant_id", "occurred_at"),
        "payments",
    )
    labels = (
        sources[LABELS]
        .select(*_LABEL_EVENT_KEY, LINE_NO, "target")
        .dropna(subset=_LABEL_EVENT_KEY)
    )
    hot_ids = find_hot_keys(labels, LABELS.key)
    timestamped_payments = payments.filter("occurred_at IS NOT NULL")
    deltas = keyed_join(
        _compute_verdict_deltas(labels, hot_ids),
        timestamped_payments,
        "id",
        "inner",
        left_hot=hot_ids,
    )
    deltas = deltas.withColumns(
        {"occurred_at": greatest("occurred_at", "labelled_at"), "is_change": lit(True)}
    )
    deltas = stage(deltas.drop("id", "labelled_at"), "verdicts")
    timeline = payments.withColumn("is_change", lit(False)).unionByName(deltas, True)
    hot_keys = find_hot_keys_by_column(timeline, ["card_id", "merchant_id"])

    history_columns = []
    for entity in ("card", "merchant"):
        key = f"{entity}_id"
        sums = {
            f"{entity}_{name}": running_sum(when(isnotnull(key), col(name)))
            for name in VERDICT_COUNTS
        }
        if history_columns and hot_keys[key]:
            # Avoid recomputing the previous running sums when the hot keys are split out.
            timeline = with_measured_size(timeline, "timeline")
        # Payments sort before deltas with the same timestamp, and null timestamps sort first.
        timeline = with_running(
            timeline, [key], ["occurred_at", "is_change", LINE_NO], sums, hot_keys[key]
        )
        history_columns += [coalesce(name, lit(0)).alias(name) for name in sums]
    return timeline.filter("NOT is_change").select(*payments.columns, *history_columns)


def _compute_verdict_deltas(labels: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Return ``id``, ``labelled_at`` and the deltas for each label that changes the :data:`VERDICT_COUNTS`."""
    # Without hot ids, the deduplication, the window and the join to payments share a single shuffle.
    label_events = keep_latest_per_key(
        labels if hot_ids else labels.repartition(LABELS.key), _LABEL_EVENT_KEY
    ).select(
        col(LABELS.key).alias("id"),
        "labelled_at",
        has_known_label().eqNullSafe(True).cast("int").alias("decided"),
        is_fraud().cast("int").alias("frauds"),
    )
    if hot_ids:
        label_events = with_measured_size(label_events, "timeline")
    previous_label = max_before(struct("labelled_at", *VERDICT_COUNTS))
    deltas = with_running(
        label_events, ["id"], ["labelled_at"], {"before": previous_label}, hot_ids
    ).selectExpr(
        "id",
        "labelled_at",
        *(f"{name} - coalesce(before.{name}, 0) AS {name}" for name in VERDICT_COUNTS),
    )
    return deltas.filter("decided != 0 OR frauds != 0")
