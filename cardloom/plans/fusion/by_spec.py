"""Configuration-driven fusion for any fact table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardloom.functions.text import quoted
from cardloom.operators.fusion import fuse
from cardloom.operators.lookups import FusionError, Lookup
from cardloom.sources.folder import SourceFolder

ORDER_LINES_SPEC = {
    "fact": "lineitem",
    "columns": [
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_suppkey",
        "l_extendedprice",
    ],
    "lookups": [
        {
            "table": "orders",
            "on": "l_orderkey",
            "columns": ["o_orderdate", "o_custkey"],
        },
        {
            "table": "customer",
            "via": "orders",
            "on": "o_custkey",
            "columns": ["c_name"],
        },
        {
            "name": "customer_nation",
            "table": "nation",
            "via": "customer",
            "on": "c_nationkey",
            "columns": {"n_name": "customer_nation"},
        },
        {"table": "part", "on": "l_partkey", "columns": ["p_name"]},
        {"table": "supplier", "on": "l_suppkey", "columns": ["s_name"]},
        {
            "name": "supplier_nation",
            "table": "nation",
            "via": "supplier",
            "on": "s_nationkey",
            "columns": {"n_name": "supplier_nation"},
        },
    ],
}


def fusion_by_spec(
    spark: SparkSession, source_dir: str, spec: Mapping[str, Any] = ORDER_LINES_SPEC
) -> DataFrame:
    """Join the Parquet tables listed in ``spec``, which defaults to order lines with six lookups.

    A spec is a JSON-like mapping with the ``fact`` table, its optional ``columns``, and ``lookups``. Each
    lookup has a ``table`` and any fields of :class:`~cardloom.operators.lookups.Lookup`. By default, it
    is named after its table and keyed by the first column, which is assumed to be unique. Unknown
    columns and conflicting output names raise ``FusionError`` before any rows are read.
    """
    load_table = cache(SourceFolder(spark, source_dir).table)
    fact = load_table(spec["fact"])
    selected_columns = spec.get("columns", fact.columns)
    if unknown_columns := sorted(set(selected_columns) - set(fact.columns)):
        raise FusionError(
            f"The fact table has no columns {', '.join(unknown_columns)}."
        )

    lookups = []
    for entry in spec["lookups"]:
        lookup_df = load_table(entry["table"])
        overrides = {field: value for field, value in entry.items() if field != "table"}
        defaults = {
            "name": entry["table"],
            "key": lookup_df.columns[0],
            "repeats": "unique",
        }
        try:
            lookups.append(Lookup(rows=lookup_df, **(defaults | overrides)))
        except TypeError as error:
            raise FusionError(
                f"The lookup in {entry['table']} is not valid: {error}"
            ) from error

    join_keys = {lookup.on for lookup in lookups if lookup.via is None}
    join_only_columns = [
        name
        for name in fact.columns
        if name in join_keys and name not in selected_columns
    ]
    return fuse(
        fact.select(*map(quoted, [*selected_columns, *join_only_columns])), lookups
    ).drop(*join_only_columns)
