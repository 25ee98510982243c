"""Group cardholders into households by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    lit,
    lower,
    trim,
)

from cardloom.functions.measures import sum_counts
from cardloom.functions.text import empty_as_null
from cardloom.operators.graph import connected_components
from cardloom.operators.joins import keyed_join
from cardloom.plans.enrichment import current_rows
from cardloom.sources.catalog import CARDS, USERS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import stage

LINKING_COLUMNS = ("address", "email")


def linked_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group cardholders into connected components by shared address or email.

    Matching ignores case and surrounding spaces. The group id is its smallest user id. Each holder is linked
    only to the smallest user id with the same value, so even a widely shared address adds one edge per holder.
    """
    sources = SourceFolder(spark, source_dir)
    users = current_rows(sources, USERS).withColumnRenamed("id", "user_id")
    contact_keys = [
        concat(lit(f"{name}:"), empty_as_null(lower(trim(name))))
        for name in LINKING_COLUMNS
    ]
    contacts = stage(
        users.select(
            "user_id", explode(array(*contact_keys)).alias("contact")
        ).dropna(),
        "contacts",
    )
    contact_stats = contacts.groupBy("contact").agg(
        F.min("user_id").alias("left"), count("*").alias("users")
    )
    edges = keyed_join(
        contacts, contact_stats.filter("users > 1"), "contact", "inner"
    ).selectExpr("left", "user_id AS right")

    card_counts = (
        current_rows(sources, CARDS).groupBy("user_id").agg(count("*").alias("cards"))
    )
    members = (
        users.join(
            connected_components(edges).withColumnRenamed("node", "user_id"),
            "user_id",
            "left",
        )
        .join(card_counts, "user_id", "left")
        .select("user_id", coalesce("component", "user_id").alias("group_id"), "cards")
    )
    members = stage(members, "members")
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_counts("cards").alias("group_cards")
    )
    return keyed_join(members, group_stats, "group_id").select(
        "user_id", "group_id", "group_size", "group_cards"
    )
