"""Fraud exposure and risk propagation on the card-merchant graph."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit, when

from cardloom.functions.measures import is_fraud
from cardloom.operators.joins import find_hot_keys_by_column, keyed_join, shuffle_join
from cardloom.operators.sizing import fits_broadcast, with_measured_size
from cardloom.plans.enrichment import current_rows
from cardloom.sources.catalog import LABELS, TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import stage

EXPOSURE_WINDOW = timedelta(days=30)
MIN_VICTIMS = 2
OWN_RISK_WEIGHT = 0.15
RISK_ITERATIONS = 10
# Iterations in one query plan reuse the shuffled edges. Risks are staged between plans to truncate the lineage.
ITERATIONS_PER_PLAN = 2


def compromised_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the merchants where several cards were used in the 30 days before their first fraud."""
    sources = SourceFolder(spark, source_dir)
    payments = sources[TRANSACTIONS].filter(
        "card_id IS NOT NULL AND occurred_at IS NOT NULL"
    )
    frauds = keyed_join(payments, _get_fraud_ids(sources), "id", "left_semi")
    first_frauds = with_measured_size(
        frauds.groupBy("card_id").agg(F.min("occurred_at").alias("first_fraud")),
        "first-frauds",
    )

    occurred_at = col("occurred_at")
    first_fraud = col("first_fraud")
    exposed_at = when(
        (occurred_at < first_fraud) & (occurred_at >= first_fraud - EXPOSURE_WINDOW),
        occurred_at,
    )
    per_card = (
        keyed_join(payments.filter("merchant_id IS NOT NULL"), first_frauds, "card_id")
        .groupBy("merchant_id", "card_id")
        .agg(F.min(exposed_at).alias("earliest"), F.max(exposed_at).alias("latest"))
    )
    return (
        per_card.groupBy("merchant_id")
        .agg(
            count("earliest").alias("victim_cards"),
            count("*").alias("card_count"),
            (count("earliest") / count("*")).alias("victim_share"),
            F.min("earliest").alias("earliest_visit"),
            F.max("latest").alias("latest_visit"),
        )
        .filter(col("victim_cards") >= MIN_VICTIMS)
    )


def fraud_risk_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propagate known fraud risk over the card-merchant graph to score unlabelled nodes.

    A card with a fraudulent payment has a base risk of 1. In each of ten iterations, a merchant gets the
    mean risk of its cards, and a card gets a weighted average of its base risk and its merchants' mean risk.
    """
    sources = SourceFolder(spark, source_dir)
    payments = sources[TRANSACTIONS].filter(
        "card_id IS NOT NULL AND merchant_id IS NOT NULL"
    )
    flagged = keyed_join(
        payments, _get_fraud_ids(sources).withColumn("fraud", lit(1.0)), "id"
    )
    edges = flagged.groupBy("card_id", "merchant_id").agg(
        coalesce(F.max("fraud"), lit(0.0)).alias("fraud")
    )
    edges = stage(edges, "links")
    hot_keys = find_hot_keys_by_column(edges, ["card_id", "merchant_id"])
    # The edge count is an upper bound on the number of cards or merchants to broadcast.
    can_broadcast = fits_broadcast(edges)

    def join_risk_to_edges(nodes: DataFrame, join_key: str) -> DataFrame:
        risks = nodes.select(join_key, "risk")
        if can_broadcast:
            return edges.join(broadcast(risks), join_key, "left")
        return shuffle_join(edges, risks, join_key, "left", hot_keys[join_key])

    degree = count("*").alias("link_count")
    base_risk = F.max("fraud")
    mean_risk = avg("risk").alias("risk")
    weighted_risk = (
        OWN_RISK_WEIGHT * base_risk + (1 - OWN_RISK_WEIGHT) * avg("risk")
    ).alias("risk")
    cards = edges.groupBy("card_id").agg(base_risk.alias("risk"))
    for iteration in range(RISK_ITERATIONS):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            cards = stage(cards, "risks")
        merchants = (
            join_risk_to_edges(cards, "card_id")
            .groupBy("merchant_id")
            .agg(degree, mean_risk)
        )
        cards = (
            join_risk_to_edges(merchants, "merchant_id")
            .groupBy("card_id")
            .agg(degree, weighted_risk)
        )
    nodes = cards.select(lit("card"), "*").union(merchants.select(lit("merchant"), "*"))
    return nodes.toDF("node_kind", "node_id", "link_count", "risk")


def _get_fraud_ids(sources: SourceFolder) -> DataFrame:
    """Return the ``id`` of each transaction whose latest label is fraud, a small subset of all labels."""
    return with_measured_size(
        current_rows(sources, LABELS)
        .filter(is_fraud())
        .select(col(LABELS.key).alias("id")),
        "frauds",
    )
