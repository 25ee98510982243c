"""Parsing of fraud labels from JSON documents of several shapes and from JSON Lines files.

Every format is first normalized to *entries*, each with a ``key`` and a ``value`` node. For an object
member, these hold the id and the target. For a record, ``key`` is null and ``value`` is the record.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    get,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    posexplode,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cardloom.functions import json_text
from cardloom.functions.shaping import prevent_inlining
from cardloom.functions.text import as_integer, make_unique_names
from cardloom.operators.ranking import keep_latest_per_key
from cardloom.operators.sizing import repartition_small_input
from cardloom.sources.catalog import MAX_COLUMNS, UnusableSource
from cardloom.storage import checkpoint

log = logging.getLogger(__name__)

# Fields of a label record: the id, the fallback id, and the label.
RECORD_FIELDS = ("transaction_id", "id", "target")
NESTING_KEY = "target"
UNUSABLE_SHAPES = ("invalid", "empty", "unusable")


@dataclass(frozen=True, eq=False)
class LabelDocuments:
    """Parsed JSON label documents. Results are the same whether a document was read whole or in chunks.

    Attributes:
        whole: The :func:`parse_documents` output for the documents that were read whole.
        cut_entries: Tables of ``file_id``, ``position``, ``key`` and ``value`` for the chunked documents.
        cut_shapes: Tables of ``file_id``, ``file_name`` and ``shape`` for the chunked documents.
    """

    whole: DataFrame
    cut_entries: Sequence[DataFrame] = ()
    cut_shapes: Sequence[DataFrame] = ()

    def labels(self) -> DataFrame:
        """Return ``file_id``, ``position``, ``transaction_id`` and ``target`` for labels with an integer id.

        Positions are zero-based within each file. Duplicate keys in an object keep the last value;
        records in an array are not deduplicated.
        """
        entries = self._entries().withColumn(
            "named", prevent_inlining(_extract_record_fields())
        )
        is_record = col("key").isNull()
        record_fields = col("named")
        labels = entries.select(
            "file_id",
            "position",
            as_integer(
                json_text.scalar_text(
                    coalesce("key", _extract_record_id(record_fields))
                )
            ).alias("transaction_id"),
            json_text.scalar_text(
                when(is_record, record_fields["target"]).otherwise(col("value"))
            ).alias("target"),
            octet_length("key").alias("key_length"),
            "record",
        ).dropna(subset=["transaction_id"])
        # Keys with the same numeric value and length are identical. The shuffle also redistributes a large file's labels.
        deduplicated = keep_latest_per_key(
            labels, ["transaction_id", "key_length", "file_id", "record"], "position"
        )
        return deduplicated.select("file_id", "position", "transaction_id", "target")

    def whole_labels(self) -> DataFrame:
        """Return labels like :meth:`labels`, but with ids of any type and all fields (see :func:`with_fields`)."""
        deduplicated = keep_latest_per_key(
            self._entries(), ["key", "file_id", "record"], "position"
        )
        return with_fields(deduplicated.drop("record")).filter("label_id IS NOT NULL")

    def shapes(self) -> DataFrame:
        """Return ``file_id``, ``file_name``, ``shape`` and ``entry_count`` (distinct map keys or array length)."""
        item_count = expr(
            "size(if(shape LIKE '%map', array_distinct(items.key), items.key))"
        )
        summary_dfs = [
            self.whole.select(
                "file_id", "file_name", "shape", item_count.alias("count")
            )
        ]
        for entries, shapes in zip(self.cut_entries, self.cut_shapes):
            counts = (
                entries.select("file_id", "key", _get_record_number())
                .distinct()
                .groupBy("file_id")
                .count()
            )
            summary_dfs.append(shapes.join(counts, "file_id", "left"))
        entry_count = (
            when(col("shape").isin(*UNUSABLE_SHAPES), 0)
            .otherwise(col("count"))
            .cast("bigint")
        )
        return (
            reduce(DataFrame.unionByName, summary_dfs)
            .withColumn("entry_count", entry_count)
            .drop("count")
        )

    def count_of(self, *shapes: str) -> int:
        """Count the documents that have one of the given ``shapes``."""
        documents = reduce(
            DataFrame.unionByName, self.cut_shapes, self.whole.drop("items")
        )
        return documents.filter(col("shape").isin(*shapes)).count()

    def reported(self) -> LabelDocuments:
        """Warn about unusable documents and return a copy with ``whole`` checkpointed to avoid reparsing."""
        checkpointed = replace(self, whole=checkpoint(self.whole))
        if unusable_count := checkpointed.count_of(*UNUSABLE_SHAPES):
            log.warning("Passed over %d unusable label files.", unusable_count)
        return checkpointed

    def _entries(self) -> DataFrame:
        items = self.whole.select(
            "file_id", posexplode("items").alias("position", "item")
        )
        entries = items.selectExpr("file_id", "bigint(position) AS position", "item.*")
        return reduce(DataFrame.unionByName, self.cut_entries, entries).select(
            "*", _get_record_number()
        )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse and classify ``files``, each with a ``file_id``, a ``file_name`` and one document in ``body``.

    Returns ``file_id``, ``file_name``, ``shape`` and ``items``, which holds the entries of the array or
    of the object that maps ids to targets.
    """
    node, root_entries = col("node"), col("outer")
    parsed = (
        repartition_small_input(files, "file_id")
        .select(
            "file_id",
            "file_name",
            prevent_inlining(json_text.parse(col("body"))).alias("node"),
        )
        .withColumn("outer", prevent_inlining(extract_items(node)))
    )
    last_value = try_element_at(root_entries, lit(-1))["value"]
    is_nested = has_only_nesting_key(root_entries) & json_text.is_object(last_value)
    shape = classify_shape(
        node.isNotNull(),
        size(root_entries) == 0,
        is_nested,
        json_text.is_object(node),
        get(root_entries, 0)["value"],
    )
    items = when(is_nested, json_text.object_entries(last_value)).otherwise(
        root_entries
    )
    return parsed.select(
        "file_id", "file_name", shape.alias("shape"), items.alias("items")
    )


def extract_items(node: Column) -> Column:
    """Return the entries of an object or array, or null for any other node."""
    return coalesce(
        json_text.object_entries(node),
        transform(json_text.elements(node), record_entry),
    )


def record_entry(node: Column) -> Column:
    """Wrap an array element in an entry with a null key."""
    return struct(lit(None).cast("string").alias("key"), node.alias("value"))


def has_only_nesting_key(entries: Column) -> Column:
    """Return whether every key of an object equals ``NESTING_KEY``."""
    return forall(
        entries,
        lambda entry: json_text.scalar_text(entry["key"]).eqNullSafe(NESTING_KEY),
    )


def classify_shape(
    valid: Column,
    empty: Column,
    nested: Column,
    is_object: Column,
    first_element: Column,
) -> Column:
    """Return the shape name for a document with the given properties."""
    first_record = json_text.extract_fields(first_element, *RECORD_FIELDS)
    return (
        when(~valid, "invalid")
        .when(empty, "empty")
        .when(nested, "nested_map")
        .when(is_object, "map")
        .when(first_record["transaction_id"].isNotNull(), "records")
        .when(first_record["id"].isNotNull(), "id_records")
        .otherwise("unusable")
    )


def with_fields(entries: DataFrame) -> DataFrame:
    """Replace ``key`` and ``value`` with a ``label_id`` string and a ``fields`` map.

    The map contains ``target`` (null if missing) and every other record field except the one used as
    the id. Duplicate field names keep the last value, and nested values become null.
    """
    is_record = col("key").isNull()
    record_fields = col("named")
    members = col("members")
    id_field_name = when(
        record_fields["transaction_id"].isNotNull(), "transaction_id"
    ).otherwise("id")

    def is_extra_field(member: Column, index: Column) -> Column:
        is_last_occurrence = array_position(members["key"], member["key"]) == index + 1
        return is_last_occurrence & ~json_text.scalar_text(member["key"]).isin(
            id_field_name, "target"
        )

    def build_field(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), json_text.scalar_text(value).alias("text"))

    target = build_field(
        lit("target"), when(is_record, record_fields["target"]).otherwise(col("value"))
    )
    extra_fields = transform(
        F.filter(members, is_extra_field),
        lambda member: build_field(
            json_text.scalar_text(member["key"]), member["value"]
        ),
    )
    reversed_members = reverse(json_text.object_entries(when(is_record, col("value"))))
    parsed = entries.withColumn("named", prevent_inlining(_extract_record_fields()))
    return parsed.withColumn("members", prevent_inlining(reversed_members)).select(
        *entries.drop("key", "value").columns,
        json_text.scalar_text(coalesce("key", _extract_record_id(record_fields))).alias(
            "label_id"
        ),
        map_from_entries(concat(array(target), coalesce(extra_fields, array()))).alias(
            "fields"
        ),
    )


def build_field_columns(labels: DataFrame, taken: Sequence[str]) -> list[Column]:
    """Build a column for each key in the ``fields`` map of ``labels``: ``target``, then the rest in sorted order.

    A name that is in ``taken``, or differs from another only in case, gets a numeric suffix.
    """
    name_rows = (
        labels.select(explode(map_keys("fields"))).distinct().take(MAX_COLUMNS + 1)
    )
    if len(name_rows) > MAX_COLUMNS:
        raise UnusableSource(
            f"the labels have more than {MAX_COLUMNS} different fields"
        )
    names = ["target", *sorted({name for name, in name_rows} - {"target"})]
    aliases = make_unique_names([*taken, *names])[len(taken) :]
    return [
        try_element_at("fields", lit(name)).alias(alias)
        for name, alias in zip(names, aliases)
    ]


def split_record_lines(files: DataFrame) -> DataFrame:
    """Return ``file_id``, ``record_no`` and ``line`` for every line of ``files``, repartitioned evenly."""
    lines = files.select(
        "file_id", posexplode(split("body", "\n")).alias("position", "line")
    )
    numbered_lines = lines.select(
        "file_id", (col("position").cast("bigint") + 1).alias("record_no"), "line"
    )
    return numbered_lines.repartition("file_id", "record_no")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line``, adding ``outcome``, ``transaction_id`` and ``target``.

    The outcome is ``malformed`` for a line that is not a single JSON object, ``bad_key`` for a record
    without an integer id, and otherwise ``ok``.
    """
    record = col("record")
    parsed = _parse_line_entries(lines).withColumn(
        "record", prevent_inlining(_extract_record_fields())
    )
    transaction_id = as_integer(json_text.scalar_text(_extract_record_id(record)))
    outcome = (
        when(record.isNull(), "malformed")
        .when(transaction_id.isNull(), "bad_key")
        .otherwise("ok")
    )
    return parsed.select(
        *lines.columns,
        outcome.alias("outcome"),
        transaction_id.alias("transaction_id"),
        json_text.scalar_text(record["target"]).alias("target"),
    )


def parse_full_records(lines: DataFrame) -> DataFrame:
    """Replace each non-blank ``line`` with the :func:`with_fields` columns and a ``malformed`` flag."""
    is_object = coalesce(json_text.is_object(col("value")), lit(False))
    return with_fields(
        _parse_line_entries(lines).drop("line").withColumn("malformed", ~is_object)
    )


def _parse_line_entries(lines: DataFrame) -> DataFrame:
    non_blank_lines = lines.filter(col("line").rlike(r"[^ \t\r]")).withColumn(
        "key", lit(None).cast("string")
    )
    return non_blank_lines.withColumn(
        "value", prevent_inlining(json_text.parse(col("line")))
    )


def _extract_record_fields() -> Column:
    return json_text.extract_fields(
        when(col("key").isNull(), col("value")), *RECORD_FIELDS
    )


def _get_record_number() -> Column:
    """Return the position that distinguishes array entries, or null for object members."""
    return when(col("key").isNull(), col("position")).alias("record")


def _extract_record_id(record: Column) -> Column:
    """Return a record's id node. A ``transaction_id`` set to JSON null still takes precedence over ``id``."""
    return coalesce(record["transaction_id"], record["id"])
