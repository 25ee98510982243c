"""Helpers for reshaping rows and avoiding repeated expression evaluation."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct, transform

# Maps output column names to column expressions or literals.
Variant = Mapping[str, Any]


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining ``value`` into downstream filters and projections.

    Spark never inlines generator output, so this avoids repeating expensive parsing.
    """
    return explode(array(value))


def apply_once(func: Callable[[Column], Column], value: Column) -> Column:
    """Return ``func(value)`` as a single expression that evaluates ``value`` only once."""
    return transform(array(value), func)[0]


def explode_variants(variants: Iterable[Variant]) -> Column:
    """Explode each input row into one row per variant."""
    return inline(_to_struct_array(variants))


def aggregate_variants(df: DataFrame, variants: Iterable[Variant]) -> DataFrame:
    """Compute global aggregates in one pass and return one row per variant, even if ``df`` is empty."""
    return df.agg(_to_struct_array(variants).alias("variants")).select(
        inline("variants")
    )


def _to_struct_array(variants: Iterable[Variant]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in variant.items()))
            for variant in variants
        )
    )
