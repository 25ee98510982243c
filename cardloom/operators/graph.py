"""Find root nodes and connected components in a logarithmic number of iterations.

Each iteration is staged in the shared work directory to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cardloom.operators.joins import keyed_join
from cardloom.storage import stage, stage_with_count


def trace_roots(parent_edges_df: DataFrame) -> DataFrame:
    """Resolve each node's root by following ``node`` to ``parent`` edges, one per node.

    Returns ``node``, its ``root`` (the ancestor with no parent), and the number of ``hops``. The
    latter two are null for a node that is in a cycle or leads into one.

    Uses pointer jumping: each iteration extends an active path with the path of its end node,
    doubling its length. The shortest active path that leads to a root completes in every iteration,
    so if none completes, only cycles remain.
    """
    paths_df = parent_edges_df.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("hops")
    )
    active_df, active_count = stage_with_count(
        paths_df.withColumn("open", lit(True)), "walks", "open"
    )
    resolved_dfs: list[DataFrame] = []
    previous_count = None
    while active_count and active_count != previous_count:
        all_paths_df = reduce(DataFrame.unionByName, resolved_dfs, active_df)
        next_paths_df = all_paths_df.selectExpr(
            "node AS root", "struct(root, hops, open) AS onward"
        )
        extended_df = keyed_join(active_df, next_paths_df, "root").selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.open, false) AS open",
        )
        previous_count = active_count
        extended_df, active_count = stage_with_count(extended_df, "walks", "open")
        resolved_dfs.append(extended_df.filter("NOT open"))
        active_df = extended_df.filter("open")

    is_resolved = ~col("open")
    return reduce(DataFrame.unionByName, resolved_dfs, active_df).select(
        "node",
        when(is_resolved, col("root")).alias("root"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with ``left`` to ``right`` edges.

    Returns ``node`` and ``component``, the smallest node in its component. That smallest node has
    no row of its own.

    Each iteration links every node to its smallest lower-valued neighbour and contracts the resulting
    trees to their roots. Every node merges within two iterations, so the node count halves at least
    that often.
    """
    components_df = edges_df.limit(0).select(
        col("left").alias("node"), col("left").alias("root")
    )
    edges_df = _deduplicate_edges(edges_df)
    while not edges_df.isEmpty():
        parent_edges_df = edges_df.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("parent")
        )
        roots_df = trace_roots(parent_edges_df).select("node", "root")
        components_df = stage(
            _contract_nodes(components_df, "root", roots_df).unionByName(roots_df),
            "components",
        )
        edges_df = _deduplicate_edges(
            _contract_nodes(
                _contract_nodes(edges_df, "left", roots_df), "right", roots_df
            )
        )
    return components_df.select("node", col("root").alias("component"))


def _contract_nodes(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined_df = keyed_join(df, roots_df.toDF(column, "_root"), column)
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, putting the smaller node in ``left``."""
    normalized_df = edges_df.filter(col("left") != col("right")).select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return stage(normalized_df.distinct(), "edges")
