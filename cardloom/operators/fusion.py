"""Denormalize a fact table by joining it with any number of lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from cardloom.functions.text import quoted
from cardloom.operators.joins import (
    find_hot_keys,
    find_hot_keys_by_column,
    range_partitioned_join,
    prefilter_by_keys,
    compute_range_bounds,
    shuffle_join,
)
from cardloom.operators.lookups import (
    KEY_POLICIES,
    FusionError,
    Lookup,
    validate_lookups,
)
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.sizing import fits_broadcast
from cardloom.storage import stage

COLLISION_POLICIES = ("error", "suffix", "prefix", "overwrite")
COLLISION_SUFFIX = "_right"


def fuse(
    fact_df: DataFrame,
    lookups: Sequence[Lookup],
    on_clash: str = "error",
    *,
    even_keys: bool = False,
    ranged_by: Sequence[str] = (),
) -> DataFrame:
    """Left join the lookups to ``fact_df``, preserving every fact row.

    The output contains the fact columns, then each lookup's columns, then the ``found`` flags. Its
    schema never depends on the data.

    Large lookups are joined first, from narrowest to widest, to minimize shuffle size. A large
    chained lookup is joined to its parent lookup rather than to the fact table. Small lookups are
    broadcast afterwards. The fact table is therefore shuffled once per join key that references a
    large table.

    Args:
        on_clash: How to resolve a column name collision. ``error`` raises, ``suffix`` appends
            ``_right``, ``prefix`` prepends the lookup name, and ``overwrite`` replaces the
            existing value, even with null, in the rows where the lookup matched.
        even_keys: Skip hot key detection on the fact table. Use this when it has few rows per join
            key, for example after grouping by that key.
        ranged_by: Fact columns to range partition the output by. Partitions hold ascending ranges
            of the first column, ignoring nulls; the other columns help split its hot values. This
            does not shuffle the wide output rows.
    """
    if on_clash not in COLLISION_POLICIES:
        raise FusionError(
            f"{on_clash!r} is not one of {', '.join(COLLISION_POLICIES)}."
        )
    validate_lookups(fact_df, lookups)
    output_columns = _build_output_columns(fact_df, lookups, on_clash)
    joined_df = _join_all(fact_df, lookups, even_keys, ranged_by)
    return joined_df.select(*(output.value for output in output_columns)).toDF(
        *(output.name for output in output_columns)
    )


def _join_all(
    fact_df: DataFrame,
    lookups: Sequence[Lookup],
    even_keys: bool,
    ranged_by: Sequence[str],
) -> DataFrame:
    # Keyed by lookup name. The fact table uses None, the ``via`` of lookups that join to it directly.
    base_dfs: dict[str | None, DataFrame] = {None: fact_df}
    for lookup in lookups:
        child_join_keys = [other.on for other in lookups if other.via == lookup.name]
        base_dfs[lookup.name] = _prepare_lookup_side(
            lookup, child_join_keys, _with_probe_key(base_dfs[lookup.via], lookup)
        )

    broadcast_dfs: dict[str, DataFrame] = {}
    range_lookup = next(
        (
            lookup
            for lookup in lookups
            if lookup.on in ranged_by[:1] and _can_range_partition(fact_df, lookup)
        ),
        None,
    )

    def join_large_lookups(parent_name: str | None) -> DataFrame:
        df = base_dfs[parent_name]
        lookup_dfs = {
            lookup: join_large_lookups(lookup.name)
            for lookup in lookups
            if lookup.via == parent_name
        }
        broadcast_dfs.update(
            {
                lookup.name: lookup_df
                for lookup, lookup_df in lookup_dfs.items()
                if fits_broadcast(lookup_df)
            }
        )
        large_lookups = [
            lookup
            for lookup in lookup_dfs
            if lookup.name not in broadcast_dfs and lookup is not range_lookup
        ]
        # Detect hot keys on the base tables so that sampling does not recompute any joins.
        skew_check_cols = (
            []
            if even_keys and parent_name is None
            else [_key_column_name(lookup.name) for lookup in large_lookups]
        )
        probe_hot_keys = find_hot_keys_by_column(
            reduce(_with_probe_key, large_lookups, df), skew_check_cols
        )
        for lookup in sorted(
            large_lookups, key=lambda lookup: len(lookup_dfs[lookup].columns)
        ):
            lookup_df = lookup_dfs[lookup]
            key, *extra_keys = _join_key_names(lookup, lookup_df)
            lookup_hot_keys = (
                find_hot_keys(base_dfs[lookup.name], key)
                if lookup.repeats == "all"
                else {}
            )
            df = shuffle_join(
                _with_probe_key(df, lookup),
                lookup_df,
                key,
                "left",
                probe_hot_keys.get(key, {}),
                lookup_hot_keys,
                extra_keys,
            )
            df = df.drop(key, *extra_keys)
        if range_lookup in lookup_dfs and range_lookup.name not in broadcast_dfs:
            key = _key_column_name(range_lookup.name)
            bounds = compute_range_bounds(_with_probe_key(fact_df, range_lookup), key)
            return range_partitioned_join(
                _with_probe_key(df, range_lookup), lookup_dfs[range_lookup], key, bounds
            ).drop(key)
        return (
            df.repartitionByRange(*map(quoted, ranged_by))
            if ranged_by and parent_name is None
            else df
        )

    joined_df = join_large_lookups(None)
    for lookup in lookups:
        if lookup.name in broadcast_dfs:
            lookup_df = broadcast_dfs[lookup.name]
            joined_df = _with_probe_key(joined_df, lookup).join(
                broadcast(lookup_df), _join_key_names(lookup, lookup_df), "left"
            )
    return joined_df


def _can_range_partition(fact_df: DataFrame, lookup: Lookup) -> bool:
    """Return whether the lookup is a many-to-one join on an integer column of the fact table."""
    is_direct = (
        lookup.via is None and lookup.keys == "typed" and lookup.repeats != "all"
    )
    return is_direct and isinstance(fact_df.schema[lookup.on].dataType, IntegralType)


def _with_probe_key(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Add the probe-side join key columns for ``lookup`` to ``rows``."""
    probe_col = _probe_column_name(lookup)
    key_exprs = _join_key_expressions(
        lookup, probe_col, rows.schema[probe_col].dataType
    )
    if lookup.via is not None:
        key_exprs = {
            name: when(col(quoted(_matched_column_name(lookup.via))), value)
            for name, value in key_exprs.items()
        }
    return rows.withColumns(key_exprs)


def _join_key_expressions(
    lookup: Lookup, column: str, probe_type: DataType
) -> dict[str, Column]:
    """Build the join key expressions for ``column``, which is either the lookup key or the probe column."""
    value = col(quoted(column))
    key_types = (probe_type, lookup.rows.schema[lookup.key].dataType)
    if lookup.keys == "cell" and all(
        isinstance(key_type, IntegralType) for key_type in key_types
    ):
        # Integer equality matches cell text equality, so skip the string cast; a flag distinguishes null from 0.
        return {
            _key_column_name(lookup.name): coalesce(value.cast("bigint"), lit(0)),
            _blank_column_name(lookup.name): value.isNull(),
        }
    return {_key_column_name(lookup.name): KEY_POLICIES[lookup.keys](value, probe_type)}


def _join_key_names(lookup: Lookup, rows: DataFrame) -> list[str]:
    """Return the lookup's join key columns in ``rows``. The first is used for partitioning and salting."""
    return [
        name
        for name in (_key_column_name(lookup.name), _blank_column_name(lookup.name))
        if name in rows.columns
    ]


def _prepare_lookup_side(
    lookup: Lookup, child_join_keys: Sequence[str], probe_df: DataFrame
) -> DataFrame:
    """Filter the lookup to rows that can match and select the required columns under namespaced aliases."""
    key = _key_column_name(lookup.name)
    probe_type = probe_df.schema[_probe_column_name(lookup)].dataType
    keyed_df = lookup.rows.withColumns(
        _join_key_expressions(lookup, lookup.key, probe_type)
    )
    keyed_df = keyed_df.filter(f"{quoted(key)} IS NOT NULL")
    filtered_df = prefilter_by_keys(keyed_df, probe_df, key)
    join_keys = _join_key_names(lookup, keyed_df)
    df = (
        keep_latest_per_key(filtered_df, join_keys, lookup.order)
        if lookup.repeats == "last"
        else filtered_df
    )
    required_cols = dict.fromkeys([*lookup.outputs, *child_join_keys])
    lookup_df = df.selectExpr(
        *map(quoted, join_keys),
        f"true AS {quoted(_matched_column_name(lookup.name))}",
        *(
            f"{quoted(name)} AS {quoted(_lookup_column_name(lookup.name, name))}"
            for name in required_cols
        ),
    )
    # Stage a prefiltered lookup to get its actual size, since it may now be small enough to broadcast.
    return lookup_df if filtered_df is keyed_df else stage(lookup_df, "lookup")


class _OutputColumn(NamedTuple):
    name: str
    value: Column | str
    type: DataType


def _build_output_columns(
    fact_df: DataFrame, lookups: Sequence[Lookup], on_clash: str
) -> list[_OutputColumn]:
    """Build the output columns as expressions over the joined rows, resolving name collisions."""
    output_columns: dict[str, _OutputColumn] = {}

    def add_column(output: _OutputColumn) -> None:
        if output.name.lower() in output_columns:
            raise FusionError(f"Two output columns are named {output.name}.")
        output_columns[output.name.lower()] = output

    for field in fact_df.schema:
        add_column(_OutputColumn(field.name, quoted(field.name), field.dataType))
    for lookup in lookups:
        matched = _is_matched(lookup)
        for source_col, name in lookup.outputs.items():
            value = quoted(_lookup_column_name(lookup.name, source_col))
            if source_col in lookup.defaults:
                value = when(matched, col(value)).otherwise(lookup.defaults[source_col])
            output = _OutputColumn(name, value, lookup.rows.schema[source_col].dataType)
            existing = output_columns.get(name.lower())
            if existing is None or on_clash == "error":
                add_column(output)
            elif on_clash == "suffix":
                add_column(output._replace(name=name + COLLISION_SUFFIX))
            elif on_clash == "prefix":
                add_column(output._replace(name=f"{lookup.name}_{name}"))
            else:
                output_columns[name.lower()] = _overwrite_column(
                    existing, output, matched
                )
    for lookup in lookups:
        if lookup.found:
            add_column(_OutputColumn(lookup.found, _is_matched(lookup), BooleanType()))
    return list(output_columns.values())


def _overwrite_column(
    old: _OutputColumn, new: _OutputColumn, matched: Column
) -> _OutputColumn:
    """Use ``new`` where ``matched``, else ``old``. Widen numeric types; cast other mismatched types to string."""
    old_value, new_value = (
        col(value) if isinstance(value, str) else value
        for value in (old.value, new.value)
    )
    both_numeric = isinstance(old.type, NumericType) and isinstance(
        new.type, NumericType
    )
    if old.type == new.type or both_numeric:
        return old._replace(value=when(matched, new_value).otherwise(old_value))
    return _OutputColumn(
        old.name,
        when(matched, new_value.cast("string")).otherwise(old_value.cast("string")),
        StringType(),
    )


def _is_matched(lookup: Lookup) -> Column:
    return isnotnull(quoted(_matched_column_name(lookup.name)))


def _probe_column_name(lookup: Lookup) -> str:
    return (
        lookup.on if lookup.via is None else _lookup_column_name(lookup.via, lookup.on)
    )


def _key_column_name(lookup_name: str) -> str:
    return f"__key_{lookup_name}"


def _blank_column_name(lookup_name: str) -> str:
    return f"__blank_{lookup_name}"


def _matched_column_name(lookup_name: str) -> str:
    return f"__matched_{lookup_name}"


def _lookup_column_name(lookup_name: str, column: str) -> str:
    return f"__{lookup_name}:{column}"
