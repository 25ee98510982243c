"""Mixing sources to target weights by hash thresholds, in built-in functions only.

Every document draws a hash. A source is taken whole as often as fits its target, and once more up
to the threshold below which the draws hold the rest. That threshold is found in a histogram of sizes
by the draws' leading bits; only the bucket that holds it is divided further, until it has one draw.
Documents are then filtered, never sorted, and a large source costs no task more than a small one.

All budgets use the same draws, so the mix for a smaller budget is part of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from cardloom.llm.text import word_count
from cardloom.operators.joins import keyed_join
from cardloom.storage import stage, stage_with_count

DRAW_BITS = 60
BUCKET_BITS = 12

# By source, with 0 for those not named; or a cycle dealt to the sources in code point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Args:
        budgets: Sizes of the mixes, as shares of the size of all documents.
        max_epochs: How often a document may be taken. What a source cannot supply is shared among the
            others by weight; a budget beyond all of them is not met.
        size: A document's size, such as a column of token counts. By default its number of words.

    Returns one row per row of ``docs`` and budget: ``doc_id``, ``source``, ``size``, ``budget``,
    ``source_size``, ``target`` and ``copies``. A source misses its target by at most half a document.

    Null is a source of its own. A null text, or a null or negative size, has size 0, and a source of
    size 0 is not taken. Rows that agree in ``doc_id`` (null or not) and text draw alike and count
    as one document at the threshold. An empty table gives no rows.
    """
    sized = _stage_document_sizes(docs, size, seed)
    planned = keyed_join(
        sized, _compute_thresholds(sized, weights, budgets, max_epochs), "key"
    )
    by_budget = planned.select("doc_id", "source", "size", "draw", inline("plans"))
    return by_budget.select(
        "doc_id",
        "source",
        "size",
        "budget",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, unchanged, each as many times as :func:`plan_mix` takes it."""
    thresholds = _compute_thresholds(
        _stage_document_sizes(docs, size, seed), weights, [budget], max_epochs
    )
    rows = docs.select(
        struct("*").alias("row"),
        _source_join_key().alias("key"),
        _sampling_hash(seed).alias("draw"),
    )
    planned = keyed_join(rows, thresholds, "key").select("row", "draw", inline("plans"))
    return planned.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
        "row.*"
    )


def _stage_document_sizes(docs: DataFrame, size: Column | None, seed: int) -> DataFrame:
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    columns = [
        "doc_id",
        "source",
        _source_join_key().alias("key"),
        _sampling_hash(seed).alias("draw"),
        size.alias("size"),
    ]
    return stage(docs.select(*columns), "sizes")


def _source_join_key() -> Column:
    """The source as a join key that is never null, and sorts the null source last."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null"))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("bigint"), "text"), 64 - DRAW_BITS
    )


def _copy_count() -> Column:
    return col("epochs") + (col("draw") < col("threshold")).cast("int")


def _compute_target_sizes(
    sized: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """``key``, ``budget``, ``source_size`` and ``target``. The windows see one row per source.

    Sources run out in the order of their supply per weight. Supposing that the first few have gives
    a rate per weight for the others, and the highest of those rates is the one that fills the budget.
    """
    given = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not given or not budgets or min(*given, *budgets, max_epochs) < 0:
        raise ValueError(
            "Weights and budgets are needed, and neither they nor the epochs may be negative."
        )
    mix = Window.partitionBy("budget")
    if isinstance(weights, Mapping):
        keys = ["null" if source is None else f"={source}" for source in weights]
        weight = try_element_at(
            map_from_arrays(lit(keys), lit(list(map(float, given)))), col("key")
        )
    else:
        weight = lit(list(map(float, given)))[
            (row_number().over(mix.orderBy("key")) - 1) % len(given)
        ]
    sources = (
        sized.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("budget", explode(lit(sorted(set(map(float, budgets))))))
        .withColumn("weight", coalesce(weight, lit(0.0)))
        .withColumn("supply", expr(f"if(weight > 0, {max_epochs} * source_size, 0)"))
    )
    order = [try_divide("supply", "weight"), col("key")]
    spent = F.sum("supply").over(mix.orderBy(*order)) - col("supply")
    weight_left = F.sum("weight").over(mix.orderBy(*map(desc, order)))
    rate = try_divide(
        col("budget") * F.sum("source_size").over(mix) - spent, weight_left
    )
    target = least(
        col("supply").cast("double"), col("weight") * F.max("rate").over(mix)
    )
    return sources.withColumn("rate", rate).select(
        "key", "budget", "source_size", target.alias("target")
    )


def _compute_thresholds(
    sized: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """One row per source: its ``key`` and, in ``plans``, its epochs and threshold for every budget."""
    search = (
        _compute_target_sizes(sized, weights, budgets, max_epochs)
        .withColumn("rest", expr("coalesce(try_mod(target, source_size), 0)"))
        .withColumn(
            "epochs",
            expr("int(coalesce(round(try_divide(target - rest, source_size)), 0))"),
        )
        .selectExpr("*", "0L AS bucket", "if(rest = 0, 0L, NULL) AS threshold")
    )
    unsettled = col("threshold").isNull()
    settled = []
    shift = DRAW_BITS
    while True:
        search, remaining = stage_with_count(search, "thresholds", unsettled)
        settled.append(search.filter(~unsettled))
        if not remaining:
            break
        search = _refine_boundary_buckets(sized, search.filter(unsettled), shift)
        shift -= BUCKET_BITS
    plans = collect_list(
        struct("budget", "source_size", "target", "epochs", "threshold")
    )
    return stage(
        reduce(DataFrame.unionByName, settled).groupBy("key").agg(plans.alias("plans")),
        "mix",
    )


def _refine_boundary_buckets(
    sized: DataFrame, search: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary ``bucket``, the draws that agree above ``shift`` bits, to the part where ``rest`` ends."""
    boundaries = search.withColumn("cell", concat_ws(" ", "bucket", "key")).drop(
        "bucket"
    )
    cells = sized.filter("size > 0").withColumn(
        "cell", concat_ws(" ", shiftright("draw", shift), "key")
    )
    if shift < DRAW_BITS:
        cells = keyed_join(
            cells, boundaries.select("cell"), "cell", "left_semi", left_hot={}
        )
    histogram = cells.groupBy(
        "cell", shiftright("draw", shift - BUCKET_BITS).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    earlier = F.sum("size").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - col("size")
    return (
        keyed_join(histogram, boundaries, "cell", "inner", left_hot={})
        .withColumn("rest", col("rest") - earlier)
        .filter("rest >= 0 AND rest < size")
        .withColumn(
            "threshold",
            expr("if(lowest = highest, lowest + int(2 * rest >= size), NULL)"),
        )
        .select(*search.columns)
    )
