"""Profile the causes of missing values in the fused columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from cardloom.functions.measures import sum_counts
from cardloom.functions.shaping import explode_variants
from cardloom.operators.counting import value_counts
from cardloom.plans.enrichment import enrich
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder

# Maps each profiled transaction column to the lookup columns that depend on it and their match flags.
PROFILED_COLUMNS = {
    "id": {"target": "label_found"},
    "card_id": {
        "user_id": "card_found",
        "brand": "card_found",
        "credit_limit": "card_found",
        "full_name": "user_found",
        "address": "user_found",
        "credit_score": "user_found",
    },
    "amount": {},
    "mcc": {"mcc_description": "mcc_found"},
    "memo": {},
}


def unified_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the fused columns, distinguishing lookup misses from nulls and empty strings in the sources.

    Transactions are counted by key first, so each lookup value is evaluated once per key rather than once
    per transaction.
    """
    sources = SourceFolder(spark, source_dir)
    counts_df = reduce(
        DataFrame.union,
        (
            _count_cell_values(sources, key, lookup_columns)
            for key, lookup_columns in PROFILED_COLUMNS.items()
        ),
    )
    found = col("found")
    value = col("value")
    row_count = col("rows")
    profile = counts_df.groupBy("column_name").agg(
        sum_counts(when(~found, row_count)).alias("unmatched_rows"),
        sum_counts(when(found & value.isNull(), row_count)).alias("null_rows"),
        sum_counts(when(value == "", row_count)).alias("empty_rows"),
        sum_counts(when(value != "", row_count)).alias("filled_rows"),
        count_if(value != "").alias("distinct_values"),
    )
    column_names = [
        name
        for key, lookup_columns in PROFILED_COLUMNS.items()
        for name in (key, *lookup_columns)
    ]
    all_columns_df = spark.range(1).select(
        explode(lit(column_names)).alias("column_name")
    )
    return all_columns_df.join(profile, "column_name", "left").fillna(0)


def _count_cell_values(
    sources: SourceFolder, key: str, lookup_columns: Mapping[str, str]
) -> DataFrame:
    """Count the rows for each distinct value of ``key`` and of the lookup columns that depend on it."""
    counts_df = value_counts(sources[TRANSACTIONS], key)
    key_values = _unpivot_cells(counts_df, {key: lit(True)})
    if not lookup_columns:
        return key_values
    enriched_df = enrich(
        counts_df,
        sources,
        [*lookup_columns, *dict.fromkeys(lookup_columns.values())],
        even_keys=True,
    )
    lookup_values = _unpivot_cells(
        enriched_df, {name: col(flag) for name, flag in lookup_columns.items()}
    )
    return key_values.union(
        lookup_values.groupBy("column_name", "found", "value").agg(
            F.sum("rows").alias("rows")
        )
    )


def _unpivot_cells(
    counts_df: DataFrame, match_flags: Mapping[str, Column]
) -> DataFrame:
    column_values = [
        {"column_name": name, "found": flag, "value": col(name).cast("string")}
        for name, flag in match_flags.items()
    ]
    return counts_df.select(explode_variants(column_values), "rows")
