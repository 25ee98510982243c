"""Compare two tables as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from cardloom.functions.text import quoted
from cardloom.operators.sizing import repartition_by_row_count


def reconcile(df_a: DataFrame, df_b: DataFrame, different_rows: int = 0) -> DataFrame:
    """Return rows whose counts differ between ``df_a`` and ``df_b``, with the counts as ``rows_a`` and ``rows_b``.

    The comparison is null-safe. Both tables share one shuffle, with duplicates pre-aggregated map-side.
    If duplicates are rare, pass the estimated distinct row count across both tables as ``different_rows``.
    When it is large, rows are aggregated only after the shuffle, using enough partitions to hold them.
    """
    union_df = df_a.withColumn("_in_a", lit(True)).unionByName(
        df_b.withColumn("_in_a", lit(False))
    )
    columns = [quoted(name) for name in df_a.columns]
    counts_df = (
        repartition_by_row_count(union_df, different_rows, *columns)
        .groupBy(*columns)
        .agg(count_if("_in_a").alias("rows_a"), count_if(~col("_in_a")).alias("rows_b"))
    )
    return counts_df.filter("rows_a != rows_b")
