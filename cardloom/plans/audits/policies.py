"""Compare how different fusion policies affect the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
)

from cardloom.functions.measures import sum_counts, sum_money
from cardloom.functions.shaping import Variant, aggregate_variants
from cardloom.functions.text import to_cell_text, nullify_empty_strings
from cardloom.operators.fusion import fuse
from cardloom.operators.joins import keyed_join
from cardloom.operators.lookups import Lookup
from cardloom.operators.reconcile import reconcile
from cardloom.operators.sizing import with_measured_size
from cardloom.plans.enrichment import build_bank_lookup, enrich
from cardloom.sources.catalog import CARDS, CODES, LABELS, TRANSACTIONS, USERS
from cardloom.sources.folder import SourceFolder

# Maps each output column to the key policy it evaluates.
KEY_POLICY_COLUMNS = {
    "by_text": "cell",
    "by_filled_text": "filled",
    "by_integer": "integer",
}
COMPARED_COLUMNS = {
    LABELS: ["target"],
    CARDS: ["user_id", "credit_limit"],
    USERS: ["credit_score"],
    CODES: ["mcc_description"],
}
# Overwrites in the order applied: (lookup, lookup column, fused column holding the previous value).
OVERWRITES = (
    ("cards", "id", "id"),
    ("cards", "status", "status"),
    ("users", "id", "cards_id"),
    ("users", "city", "city"),
    ("users", "updated_at", "cards_updated_at"),
)


def fan_out_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the extra rows and double-counted amounts each lookup join would add if all matches were kept.

    The fan-out is never materialized: each transaction is weighted by its match counts.
    """
    sources = SourceFolder(spark, source_dir)
    match_counts = {
        source: sources[source].groupBy(source.key).agg(count("*").alias(source.kind))
        for source in (LABELS, USERS, CODES)
    }
    # Rows for the same card can reference different users, so sum the user matches over those rows.
    card_rows = keyed_join(
        sources[CARDS],
        match_counts.pop(USERS).withColumnRenamed("id", "user_id"),
        "user_id",
    )
    card_match_counts = card_rows.groupBy("id").agg(
        count("*").alias("cards"), F.sum(coalesce("users", lit(1))).alias("users")
    )
    match_counts[CARDS] = with_measured_size(card_match_counts, "card-matches")
    lookups = [
        build_bank_lookup(source, df, repeats="unique")
        for source, df in match_counts.items()
    ]
    weighted_df = fuse(
        sources[TRANSACTIONS].select("line_no", "id", "card_id", "mcc", "amount"),
        lookups,
    )

    label_factor, card_factor, user_factor, code_factor = (
        coalesce(source.kind, lit(1)) for source in (LABELS, CARDS, USERS, CODES)
    )
    weights = {
        TRANSACTIONS: lit(1),
        LABELS: label_factor,
        CARDS: label_factor * card_factor,
        USERS: label_factor * user_factor,
        CODES: label_factor * user_factor * code_factor,
    }
    steps, previous_weight = [], weights[TRANSACTIONS]
    for step_no, (source, weight) in enumerate(weights.items()):
        steps.append(
            {
                "step_no": step_no,
                "step_name": source.kind,
                "row_count": sum_counts(weight),
                "added_rows": sum_counts(weight - previous_weight),
                "amount_total": sum_money(col("amount") * weight),
            }
        )
        previous_weight = weight
    return aggregate_variants(weighted_df, steps)


def key_policy_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare matches for each merchant code in use under the ``cell``, ``filled`` and ``integer`` key policies."""
    sources = SourceFolder(spark, source_dir)
    mcc_text = to_cell_text(col("mcc")).alias("mcc")
    codes_in_use = (
        sources[TRANSACTIONS].groupBy(mcc_text).agg(count("*").alias("row_count"))
    )
    lookups = [
        Lookup(
            name,
            sources[CODES],
            "mcc",
            "mcc",
            columns={"mcc_description": name},
            keys=policy,
        )
        for name, policy in KEY_POLICY_COLUMNS.items()
    ]
    policies_agree = size(array_distinct(array(*KEY_POLICY_COLUMNS))) == 1
    return fuse(codes_in_use, lookups, even_keys=True).withColumn(
        "policies_agree", policies_agree
    )


def overwrite_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values that ``fusion_overwrite`` keeps, fills, erases or replaces for each column name collision."""
    sources = SourceFolder(spark, source_dir)
    lookups = [
        build_bank_lookup(
            source,
            sources[source],
            keys="cell",
            found=f"{source.kind}_found",
            columns={
                name: f"{source.kind}_{name}"
                for name in ("id", colliding_column, "updated_at")
            },
        )
        for source, colliding_column in ((CARDS, "status"), (USERS, "city"))
    ]
    fused_df = fuse(
        sources[TRANSACTIONS].select("line_no", "id", "card_id", "status", "city"),
        lookups,
    )
    return aggregate_variants(
        nullify_empty_strings(fused_df),
        (_overwrite_metrics(*overwrite) for overwrite in OVERWRITES),
    )


def fusion_variant_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile two fusion outputs row by row to show the impact of a policy change.

    Variant A is the unified dataset. Variant B keeps every match and compares codes as integers.
    """
    sources = SourceFolder(spark, source_dir)
    transactions = sources[TRANSACTIONS].select("line_no", "id", "card_id", "mcc")
    compared_columns = [name for names in COMPARED_COLUMNS.values() for name in names]
    key_policies = {CODES: "integer"}
    fan_out_lookups = [
        build_bank_lookup(
            source,
            sources[source],
            columns=names,
            repeats="all",
            keys=key_policies.get(source, "typed"),
        )
        for source, names in COMPARED_COLUMNS.items()
    ]
    return reconcile(
        enrich(transactions, sources, compared_columns).select(
            "line_no", *compared_columns
        ),
        fuse(transactions, fan_out_lookups).select("line_no", *compared_columns),
        different_rows=2 * transactions.count(),
    )


def _overwrite_metrics(
    lookup_name: str, column_name: str, previous_column: str
) -> Variant:
    matched = col(f"{lookup_name}_found")
    old_value = col(previous_column)
    new_value = col(f"{lookup_name}_{column_name}")
    return {
        "lookup": lookup_name,
        "column_name": column_name,
        "matched_rows": count_if(matched),
        "unchanged_rows": count_if(matched & old_value.eqNullSafe(new_value)),
        "filled_rows": count_if(matched & old_value.isNull() & new_value.isNotNull()),
        "erased_rows": count_if(matched & old_value.isNotNull() & new_value.isNull()),
        "replaced_rows": count_if(matched & (old_value != new_value)),
    }
