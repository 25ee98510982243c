"""Equi-joins that broadcast one side when it is small enough, and otherwise salt the hot keys.

AQE skew join handling is not enough here: it does not apply when a join side comes directly from
an aggregation on the join key, as every deduplicated lookup does.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    grouping,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from cardloom.functions.text import quoted
from cardloom.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
    required_task_count,
)
from cardloom.storage import stage_with_count

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 3
# Each salt bucket holds at most this fraction of a partition, so a hot key's rows are distributed evenly.
SALT_SHARE = 1 / 8
MIN_PREFILTER_GAIN = 10
SAMPLED_KEYS_PER_RANGE = 100
ROW_ID = "line_no"

# Maps each hot key value (as a string, or None for the null key) to its number of salt buckets.
HotKeys = Mapping[str | None, int]


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of ``key`` that would each fill at least half a shuffle partition.

    Detection uses a sample and is skipped for tables small enough to broadcast. Each key's salt count
    is proportional to its row count, so the total stays proportional to the partition count. This only
    affects partitioning: false positives and false negatives do not change the result.
    """
    return find_hot_keys_by_column(df, [key])[key]


def find_hot_keys_by_column(df: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Compute :func:`find_hot_keys` for each column in ``keys`` with a single scan of ``df``."""
    hot_keys_by_column = {key: {} for key in keys}
    if not keys or fits_broadcast(df):
        return hot_keys_by_column
    num_partitions = shuffle_partitions(df)
    sample_df = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    key_counts = (
        sample_df.select(
            posexplode(array(*(col(key).cast("string") for key in keys))).alias(
                "key_no", "value"
            )
        )
        .groupingSets([("key_no", "value"), ()], "key_no", "value")
        .agg(grouping("value").alias("is_total"), count("*").alias("rows"))
        .filter(col("rows") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("is_total"), desc("rows"))
        .take(1 + 2 * num_partitions * len(keys))
    )
    if not key_counts:
        return hot_keys_by_column
    total, *top_key_counts = key_counts
    for row in top_key_counts:
        partition_fill_ratio = num_partitions * row.rows * len(keys) / total.rows
        if partition_fill_ratio >= 0.5:
            # Round up to a power of four to limit the distinct salt counts, each of which adds a per-row check.
            hot_keys_by_column[keys[row.key_no]][row.value] = 4 ** math.ceil(
                math.log(partition_fill_ratio / SALT_SHARE, 4)
            )
    return hot_keys_by_column


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    *,
    left_hot: HotKeys | None = None,
    right_repeats: bool = False,
) -> DataFrame:
    """Join on the ``key`` column of both sides. Null keys never match.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        left_hot: The left side's hot keys, if known, to skip detection. Pass ``{}`` when the left
            side has one row per key.
        right_repeats: Whether the right side can have many rows per key, in which case its hot keys
            are salted too (``left`` and ``inner`` joins only).
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    if how == "inner" and fits_broadcast(left):
        return broadcast(left).join(right, key, how)
    if left_hot is None:
        left_hot = find_hot_keys(left, key)
    return shuffle_join(
        left,
        right,
        key,
        how,
        left_hot,
        find_hot_keys(right, key) if right_repeats else None,
    )


def shuffle_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot: HotKeys,
    right_hot: HotKeys | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join two large tables without sending all rows of a hot key to a single task.

    Salting is applied only when needed. Without it, a side that was just grouped by ``key`` reuses
    its partitioning, with no further shuffle or sort. ``extra_keys`` are additional equi-join columns.
    """
    right_hot = _without_null_key(right_hot or {})
    if not right_hot and not _without_null_key(left_hot):
        # Inner and semi joins drop null keys before the shuffle.
        if not left_hot or how in ("inner", "left_semi"):
            return left.join(right, [key, *extra_keys], how)
        if isinstance(left.schema[key].dataType, (IntegerType, LongType, StringType)):
            return _join_salting_nulls(left, right, key, extra_keys, how)
    return _salted_join(left, right, key, extra_keys, how, left_hot, right_hot)


def compute_range_bounds(df: DataFrame, key: str) -> list[int]:
    """Return ascending bounds on the integer ``key`` that partition ``df`` evenly. Hot keys appear repeatedly.

    ``df`` is scanned once, for a sample that also estimates its row count. The number of values collected
    to the driver is proportional to the partition count.
    """
    sample_df, sample_count = stage_with_count(
        df.select(key).sample(SAMPLE_FRACTION, seed=0), "sampled-keys", lit(True)
    )
    num_partitions = max(
        2,
        shuffle_partitions(df),
        required_task_count(round(sample_count / SAMPLE_FRACTION)),
    )
    fraction = min(1.0, SAMPLED_KEYS_PER_RANGE * num_partitions / max(sample_count, 1))
    sorted_keys = sorted(
        value for value, in sample_df.dropna().sample(fraction, seed=0).collect()
    ) or [0]
    return [
        sorted_keys[index * len(sorted_keys) // num_partitions]
        for index in range(1, num_partitions)
    ]


def range_partitioned_join(
    left: DataFrame, right: DataFrame, key: str, bounds: Sequence[int]
) -> DataFrame:
    """Left join, range partitioning the output on ``key`` with bounds from :func:`compute_range_bounds`.

    Left rows whose key equals a bound are distributed across all adjacent partitions, and the matching
    right rows are replicated to each. Rows with a null key may land in any partition.
    """
    bound_counts = Counter(bounds)
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    spans_array = expr(
        f"array({', '.join(str(bound_counts[bound] + 1) for bound in bounds)})"
    )
    # Binary search for the number of bounds below the key.
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    num_bounds_below = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step - 1) < col(key), acc + step
        ).otherwise(acc),
    )
    first_partition = col("_first")
    num_partitions = len(bounds) + 1
    partition_span = (
        when(col(key).isNull(), num_partitions)
        .when(
            get(bounds_array, first_partition) == col(key), spans_array[first_partition]
        )
        .otherwise(1)
    )

    def assign_partitions(df: DataFrame, partition_id: Column) -> DataFrame:
        return (
            df.withColumn("_first", num_bounds_below)
            .withColumn("_part", partition_id)
            .drop("_first")
            .repartitionById(num_partitions, "_part")
        )

    partitioned_left = assign_partitions(
        left, first_partition + pmod(_row_hash(left), partition_span)
    )
    replicated_right = assign_partitions(
        right.dropna(subset=[key]),
        explode(sequence(first_partition, first_partition + partition_span - 1)),
    )
    return partitioned_left.join(replicated_right, ["_part", key], "left").drop("_part")


def prefilter_by_keys(df: DataFrame, probe_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is not in ``probe_df``, as far as possible without shuffling ``df``.

    This shrinks a large table before it is joined to a much smaller batch. For integer keys, the batch's
    min/max range is pushed down to the scan, which skips whole files of older ids. When filtering is not
    worth the cost, ``df`` itself is returned, so the subsequent join must not rely on it.
    """
    if fits_broadcast(df):
        return df
    keys_df = probe_df.select(key)
    if estimated_bytes(df.select(key)) < MIN_PREFILTER_GAIN * estimated_bytes(keys_df):
        return df
    if isinstance(keys_df.schema[key].dataType, (IntegerType, LongType)):
        df = df.filter(col(key).between(*keys_df.agg(F.min(key), F.max(key)).first()))
    if not fits_broadcast(keys_df):
        return df
    return df.join(
        broadcast(keys_df.distinct().toDF("_wanted")),
        col(key) == col("_wanted"),
        "left_semi",
    )


def is_hot_key(key: str, hot_values: Collection[str | None]) -> Column:
    """Return whether the column ``key`` is in ``hot_values`` (see :func:`find_hot_keys`). Never null."""
    non_null_values = [value for value in hot_values if value is not None]
    is_hot_value = (
        col(key).cast("string").isin(non_null_values) if non_null_values else lit(False)
    )
    return when(col(key).isNull(), None in hot_values).otherwise(is_hot_value)


def _join_salting_nulls(
    left: DataFrame, right: DataFrame, key: str, extra_keys: Sequence[str], how: str
) -> DataFrame:
    """Join without null-key skew by shuffling those left rows on synthetic keys that cannot match."""
    synthetic_key = _row_hash(left).cast(left.schema[key].dataType)
    right_aliases = {
        name: f"_right_key_{index}" for index, name in enumerate([key, *extra_keys])
    }
    join_conditions = [
        col("_left_key" if name == key else name) == col(alias)
        for name, alias in right_aliases.items()
    ]
    joined_df = left.withColumn("_left_key", coalesce(key, synthetic_key)).join(
        right.withColumnsRenamed(right_aliases),
        [*join_conditions, col(key).isNotNull()],
        how,
    )
    return joined_df.drop("_left_key", *right_aliases.values())


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    extra_keys: Sequence[str],
    how: str,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Join with salted hot keys, replicating the other side's matching rows to every salt bucket."""
    if right_hot and how not in ("left", "inner"):
        raise ValueError(
            f"The right side of a {how} join cannot be salted; deduplicate it instead."
        )
    join_keys = [key, *extra_keys, "_left_salt"]
    left = left.withColumn("_left_salt", _assign_salt(left, key, left_hot))
    right = right.withColumn("_left_salt", _explode_salts(key, left_hot))
    if not right_hot:
        return left.join(right, join_keys, how).drop("_left_salt")

    right = right.withColumns(
        {"_right_salt": _assign_salt(right, key, right_hot), "_paired": lit(True)}
    )
    left = left.withColumn("_right_salt", _explode_salts(key, right_hot))
    # A key that is hot on the right matches in at least one salt bucket, so drop its unmatched replicas.
    is_unmatched_replica = is_hot_key(key, right_hot) & col("_paired").isNull()
    joined_df = left.join(right, [*join_keys, "_right_salt"], how).filter(
        ~is_unmatched_replica
    )
    return joined_df.drop("_left_salt", "_right_salt", "_paired")


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. The partition ID spreads out duplicate rows."""
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(
        spark_partition_id(), *([ROW_ID] if ROW_ID in df.columns else hashable_cols)
    )


def _assign_salt(df: DataFrame, key: str, hot_keys: HotKeys) -> Column:
    return pmod(_row_hash(df), _salt_count(key, hot_keys))


def _explode_salts(key: str, hot_keys: HotKeys) -> Column:
    return explode(sequence(lit(0), _salt_count(key, _without_null_key(hot_keys)) - 1))


def _salt_count(key: str, hot_keys: HotKeys) -> Column:
    count_expr = lit(1)
    for num_salts in sorted(set(hot_keys.values())):
        count_expr = when(
            is_hot_key(
                key, [value for value in hot_keys if hot_keys[value] == num_salts]
            ),
            num_salts,
        ).otherwise(count_expr)
    return count_expr


def _without_null_key(hot_keys: HotKeys) -> HotKeys:
    return {
        value: num_salts for value, num_salts in hot_keys.items() if value is not None
    }
