"""Approximate join key statistics for planning a fusion before running it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from cardloom.functions.shaping import explode_variants
from cardloom.operators.bloom import build_filter, with_membership
from cardloom.plans.enrichment import PROBE_COLUMNS
from cardloom.sinks.files import write_table
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    LOOKUP_SOURCES,
    TRANSACTIONS,
    USERS,
)
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path

# Theta sketches with 2^15 entries have a standard error of 0.55%.
THETA_LOG_ENTRIES = 15
# Pre-aggregate sketches into this many groups so that no single task merges one from every input split.
MERGE_GROUPS = 512

HOT_KEY_COLUMNS = ("card_id", "merchant_id", "mcc")
# Tracking 2,000 values bounds the error at 0.1% of all rows, regardless of row order. A 0.75% threshold
# therefore reports all values above 1% and none below 0.5%, and fewer than 200 values can reach it.
TRACKED_VALUES = 2000
HOT_SHARE = 0.0075
HOT_CANDIDATES = 200


def approx_key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each lookup's left, right and shared distinct key counts without running the join."""
    sources = SourceFolder(spark, source_dir)
    key_specs = {
        source: [(source.kind, "right", source.key)] for source in LOOKUP_SOURCES
    }
    key_specs[TRANSACTIONS] = [
        (source.kind, "left", PROBE_COLUMNS[source])
        for source in (LABELS, CARDS, CODES)
    ]
    key_specs[CARDS].append((USERS.kind, "left", PROBE_COLUMNS[USERS]))
    sketches = reduce(
        DataFrame.union,
        (
            _build_key_sketches(sources[source], specs)
            for source, specs in key_specs.items()
        ),
    )

    left, right = (
        F.max(when(col("side") == side, col("sketch"))) for side in ("left", "right")
    )
    left_keys = theta_sketch_estimate(left)
    right_keys = theta_sketch_estimate(right)
    shared_keys = least(
        theta_sketch_estimate(theta_intersection(left, right)), left_keys, right_keys
    )
    return sketches.groupBy("lookup").agg(
        left_keys.alias("left_keys"),
        right_keys.alias("right_keys"),
        shared_keys.alias("shared_keys"),
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the cards, merchants and MCCs in about 1% or more of all rows, using one top-k sketch per column."""
    transactions = SourceFolder(spark, source_dir)[TRANSACTIONS]
    partial_sketches = (
        transactions.withColumn("group", _merge_group())
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            *(
                expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES})").alias(name)
                for name in HOT_KEY_COLUMNS
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged_sketches = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *(
            expr(f"approx_top_k_combine({name}, {TRACKED_VALUES})").alias(name)
            for name in HOT_KEY_COLUMNS
        ),
    )
    top_k_type = "array<struct<key_value: string, estimated_rows: bigint>>"
    top_keys = explode_variants(
        {
            "key_name": name,
            "leaders": expr(f"approx_top_k_estimate({name}, {HOT_CANDIDATES})").cast(
                top_k_type
            ),
        }
        for name in HOT_KEY_COLUMNS
    )
    candidates = merged_sketches.select(top_keys, "total_rows").select(
        "key_name", inline("leaders"), "total_rows"
    )
    return candidates.filter("key_value IS NOT NULL").filter(
        col("estimated_rows") >= HOT_SHARE * col("total_rows")
    )


def approx_label_screen(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag transactions that may have a label, using a persisted Bloom filter of the labelled IDs.

    There are no false negatives, so only flagged transactions need to be joined to the large label table.
    """
    sources = SourceFolder(spark, source_dir)
    bloom_filter = write_table(
        build_filter(sources[LABELS], LABELS.key),
        resolve_output_path(spark, output_dir, "label_filter"),
    )
    return with_membership(
        sources[TRANSACTIONS].select("line_no", "id"),
        "id",
        bloom_filter,
        "maybe_labelled",
    )


def _build_key_sketches(
    df: DataFrame, key_specs: list[tuple[str, str, str]]
) -> DataFrame:
    """Build a row of ``lookup``, ``side`` and ``sketch`` for each (lookup, side, column) spec in a single scan."""
    key_columns = [name for _, _, name in key_specs]
    # Hash the keys first, because sketches ignore empty strings.
    hashed_keys = {
        name: when(col(name).isNotNull(), xxhash64(name)) for name in key_columns
    }
    partial_sketches = (
        df.withColumn("group", _merge_group())
        .groupBy("group")
        .agg(
            *(
                theta_sketch_agg(hashed_keys[name], THETA_LOG_ENTRIES).alias(name)
                for name in key_columns
            )
        )
    )
    merged_sketches = partial_sketches.agg(
        *(theta_union_agg(name, THETA_LOG_ENTRIES).alias(name) for name in key_columns)
    )
    return merged_sketches.select(
        explode_variants(
            {"lookup": lookup, "side": side, "sketch": col(name)}
            for lookup, side, name in key_specs
        )
    )


def _merge_group() -> Column:
    return spark_partition_id() % MERGE_GROUPS
