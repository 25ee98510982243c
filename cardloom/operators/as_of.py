"""As-of (point-in-time) joins between fact rows and a versioned lookup table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, lit, struct

from cardloom.operators.joins import find_hot_keys, keyed_join
from cardloom.operators.running import running_max, with_running
from cardloom.operators.sizing import fits_broadcast, with_measured_size

MAX_SHORT_HISTORY_VERSIONS = 64

_VERSION = "_version"


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    *,
    on: str,
    at: str,
    key: str,
    valid_from: str,
    columns: Mapping[str, str],
    order: str = "line_no",
) -> DataFrame:
    """Enrich each fact with ``columns`` from the latest version of its key at or before its timestamp.

    Null keys and timestamps never match, and unmatched facts get nulls. Facts are sorted by time only for keys
    with more than :data:`MAX_SHORT_HISTORY_VERSIONS` versions; the rest use a plain lookup join.

    Args:
        on, at: The join key and timestamp columns in ``facts``.
        key, valid_from: The join key and timestamp columns in ``versions``.
        columns: A mapping from version columns to their output names.
        order: A tiebreaker column that uniquely identifies rows in each table. Among versions with
            the same timestamp, the highest value wins.
    """
    values = struct(*(col(source).alias(name) for source, name in columns.items()))
    # Structs compare field by field, so the maximum eligible version is the one in effect.
    version = struct(
        col(valid_from).alias("since"),
        col(order).alias("order"),
        values.alias("values"),
    )
    valid_versions = versions.dropna(subset=[key, valid_from]).select(
        col(key).alias(on), version.alias(_VERSION)
    )
    output_cols = [*facts.columns, f"{_VERSION}.values.*"]
    long_history_keys = (
        valid_versions.groupBy(on)
        .count()
        .filter(col("count") > MAX_SHORT_HISTORY_VERSIONS)
        .select(on)
    )
    if long_history_keys.isEmpty():
        return _search_histories(facts, valid_versions, on, at).select(output_cols)
    long_history_keys = with_measured_size(long_history_keys, "long-histories")
    short_facts, long_facts = _split_by_keys(facts, long_history_keys, on)
    short_versions, long_versions = _split_by_keys(
        valid_versions, long_history_keys, on
    )
    short_joined = _search_histories(short_facts, short_versions, on, at)
    long_joined = _merge_timelines(
        with_measured_size(long_facts, "long-history-facts"),
        long_versions,
        on,
        at,
        order,
    )
    return short_joined.select(output_cols).union(long_joined.select(output_cols))


def _split_by_keys(
    df: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows by membership in ``keys``. Null keys are unmatched."""
    hot_keys = {} if fits_broadcast(keys) else find_hot_keys(df, on)
    unmatched = keyed_join(df, keys, on, "left_anti", left_hot=hot_keys)
    return unmatched, keyed_join(df, keys, on, "left_semi", left_hot=hot_keys)


def _search_histories(
    facts: DataFrame, versions: DataFrame, on: str, at: str
) -> DataFrame:
    """Look up each fact's effective version in a per-key array of versions. Histories must be short."""
    histories = versions.groupBy(on).agg(collect_list(_VERSION).alias("_history"))
    effective_version = array_max(
        F.filter("_history", lambda version: version["since"] <= col(at))
    )
    return keyed_join(facts, histories, on).withColumn(_VERSION, effective_version)


def _merge_timelines(
    facts: DataFrame, versions: DataFrame, on: str, at: str, order: str
) -> DataFrame:
    """Interleave versions and facts by timestamp, then forward-fill the versions in time linear in both inputs."""
    changes = versions.withColumns(
        {
            at: col(_VERSION)["since"],
            order: col(_VERSION)["order"],
            "_is_fact": lit(False),
        }
    ).withColumnRenamed(_VERSION, "_change")
    timeline = facts.withColumn("_is_fact", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    forward_filled = with_running(
        timeline, [on], [at, "_is_fact", order], {_VERSION: running_max("_change")}
    )
    return forward_filled.filter("_is_fact")
