"""Filter rows by a large set of keys without shuffling the rows.

Integer keys are broadcast as a bitmap of bounded size. The bitmap is exact if it has a bit for every value
in the key range. Otherwise keys are hashed to bit positions, which allows false positives.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnotnull, lit
from pyspark.sql.types import IntegralType

from cardloom.functions.text import quoted
from cardloom.operators.joins import HotKeys, find_hot_keys, keyed_join
from cardloom.operators.sizing import fits_broadcast
from cardloom.storage import stage

# Cap the bitmap at 32 MB regardless of the number of keys.
MAX_BITS = 1 << 28
BITS_PER_HASHED_KEY = 64

_WORD_BITS = 64
_PAGE_WORDS = 64


class PrefilterResult(NamedTuple):
    """Candidate matches (``passed``) and definite non-matches (``others``). ``exact`` means no false positives."""

    passed: DataFrame
    others: DataFrame
    exact: bool


class KeyStats(NamedTuple):
    """Minimum, maximum and count of the non-null keys, used to size the bitmap."""

    lowest: int | None
    highest: int | None
    length: int


class _Bitmap(NamedTuple):
    """A paged bitmap filter. A row passes if it joins to ``pages`` on the ``is_set`` condition."""

    pages: DataFrame
    is_set: Column
    exact: bool


def key_stats_aggregates(key: str) -> list[Column]:
    """Return the aggregate expressions that compute :class:`KeyStats` for the ``key`` column."""
    return [
        F.min(key).alias("lowest"),
        F.max(key).alias("highest"),
        count(key).alias("length"),
    ]


def prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    hot: HotKeys | None = None,
    span: KeyStats | None = None,
) -> PrefilterResult:
    """Split ``df`` by whether each row's ``key`` may occur in ``keys_df``. Null keys never match.

    ``hot`` holds the hot keys of ``df``, if known. If ``span`` provides precomputed statistics for integer
    keys, ``keys_df`` is read only once and is broadcast as a bitmap regardless of its size.
    """
    keys_df = keys_df.select(key)
    can_broadcast = fits_broadcast(keys_df)
    if (can_broadcast and span is None) or not _has_integer_keys(df, keys_df, key):
        hot = find_hot_keys(df, key) if hot is None and not can_broadcast else hot
        return PrefilterResult(
            _join_with_keys(df, keys_df, key, "left_semi", hot),
            _join_with_keys(df, keys_df, key, "left_anti", hot),
            True,
        )
    if not (bitmap := _build_bitmap(keys_df, key, span)):
        return PrefilterResult(df.limit(0), df, True)
    pages, is_set, exact = bitmap
    return PrefilterResult(
        df.join(pages, is_set, "left_semi"), df.join(pages, is_set, "left_anti"), exact
    )


def prefilter_any(df: DataFrame, keys_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that pass :func:`prefilter` for any key set in ``keys_by_column``. Keys must be distinct.

    All key sets that can be broadcast, directly or as a bitmap, are checked in a single scan of ``df``.
    """
    flagged_df, any_match, shuffle_keys = df, lit(False), {}
    for key, keys_df in keys_by_column.items():
        keys_df = keys_df.select(key)
        flag_column = f"_listed_{key}"
        if fits_broadcast(keys_df):
            flagged_df = keyed_join(
                flagged_df, keys_df.withColumn(flag_column, lit(True)), key
            )
            any_match |= isnotnull(flag_column)
        elif not _has_integer_keys(df, keys_df, key):
            shuffle_keys[key] = keys_df
        elif bitmap := _build_bitmap(keys_df, key):
            flagged_df = (
                flagged_df.join(bitmap.pages, bitmap.is_set, "left")
                .withColumnRenamed("_page", flag_column)
                .drop("_words")
            )
            any_match |= isnotnull(flag_column)
    passed_df, unmatched_df = (
        flagged_df.filter(condition).select(*map(quoted, df.columns))
        for condition in (any_match, ~any_match)
    )
    for key, keys_df in shuffle_keys.items():
        matched_df, unmatched_df, _ = prefilter(unmatched_df, keys_df, key)
        passed_df = passed_df.unionByName(matched_df)
    return passed_df


def semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, span: KeyStats | None = None
) -> DataFrame:
    """Semi join on ``key``, shuffling at most the rows that pass the prefilter. Assumes ``df`` has no hot keys."""
    passed_df, _, exact = prefilter(df, keys_df, key, hot={}, span=span)
    # Duplicate keys add no cost to a bitmap, but a shuffle would send all duplicates of a key to one task.
    return (
        passed_df
        if exact
        else _join_with_keys(
            passed_df, keys_df.select(key).distinct(), key, "left_semi", {}
        )
    )


def anti_join(
    df: DataFrame, keys_df: DataFrame, key: str, span: KeyStats | None = None
) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of :func:`semi_join`."""
    passed_df, unmatched_df, exact = prefilter(df, keys_df, key, hot={}, span=span)
    return (
        unmatched_df
        if exact
        else unmatched_df.unionByName(
            _join_with_keys(passed_df, keys_df.select(key), key, "left_anti", {})
        )
    )


def _join_with_keys(
    df: DataFrame, keys_df: DataFrame, key: str, how: str, hot: HotKeys | None
) -> DataFrame:
    return keyed_join(df, keys_df, key, how, left_hot=hot).select(
        *map(quoted, df.columns)
    )


def _has_integer_keys(df: DataFrame, keys_df: DataFrame, key: str) -> bool:
    return all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (df, keys_df)
    )


def _build_bitmap(
    keys_df: DataFrame, key: str, span: KeyStats | None = None
) -> _Bitmap | None:
    """Build a bitmap of the integer keys, or return None if there are no non-null keys."""
    min_key, max_key, key_count = (
        span or keys_df.agg(*key_stats_aggregates(key)).first()
    )
    if not key_count:
        return None

    exact = max_key - min_key < MAX_BITS
    key_expr = f"bigint({quoted(key)})"
    hashed_bits = min(MAX_BITS, BITS_PER_HASHED_KEY * key_count)
    offset_expr = (
        f"{key_expr} - {min_key}L"
        if exact
        else f"pmod(xxhash64({key_expr}), {hashed_bits})"
    )
    bit_expr = f"if({key_expr} >= {min_key}L AND {key_expr} <= {max_key}L, {offset_expr}, NULL)"
    pages = broadcast(
        stage(
            _build_bitmap_pages(keys_df.selectExpr(f"{bit_expr} AS bit").dropna()),
            "screen",
        )
    )
    is_set = expr(
        f"{bit_expr} div {_WORD_BITS * _PAGE_WORDS} = _page "
        f"AND getbit(_words[int({bit_expr} div {_WORD_BITS} % {_PAGE_WORDS})], int({bit_expr} % {_WORD_BITS})) = 1"
    )
    return _Bitmap(pages, is_set, exact)


def _build_bitmap_pages(bits_df: DataFrame) -> DataFrame:
    """Pack ``bit`` positions into a ``_words`` array for each non-empty ``_page`` of the bitmap."""
    words_df = bits_df.groupBy(expr(f"bit div {_WORD_BITS} AS word")).agg(
        expr(f"bit_or(shiftleft(1L, int(bit % {_WORD_BITS}))) AS mask")
    )
    page_masks_df = words_df.groupBy(expr(f"word div {_PAGE_WORDS} AS _page")).agg(
        expr(
            f"map_from_entries(collect_list(struct(int(word % {_PAGE_WORDS}), mask))) AS masks"
        )
    )
    return page_masks_df.selectExpr(
        "_page",
        f"transform(sequence(0, {_PAGE_WORDS - 1}), n -> coalesce(try_element_at(masks, n), 0L)) AS _words",
    )
