"""Parallel reader for large JSON label documents.

Spark treats a JSON document as one record, so it is read by a single task and cannot exceed 2 GB. Large
label documents are flat, however: splitting an object on commas yields its members, and splitting an
array on closing braces yields its records. The text source can split on any separator in parallel.
A strategy is used only if every chunk of the file has the expected structure, which proves that the
whole document is valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
)

from cardloom.functions import json_text
from cardloom.functions.shaping import apply_once
from cardloom.operators.joins import keyed_join
from cardloom.sources.label_files import record_entry, classify_shape
from cardloom.sources.text_files import with_line_numbers
from cardloom.storage import stage

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Matches a string without escapes or a non-negative integer, each in its own capture group.
_SIMPLE_SCALAR_PATTERN = r'(?:"([^"\\\x00-\x1f]*+)"|(0|[1-9][0-9]*+))'
_OPENING_PATTERN = (
    _WHITESPACE_PATTERN.join([r"\{", '"target"', ":", r"\{"])
    + rf"|[\[,]{_WHITESPACE_PATTERN}\{{|\{{|"
)
# Captures a chunk's opening tokens, its bracket-free content, and the remainder.
_CHUNK_PATTERN = rf"(?s)\A{_WHITESPACE_PATTERN}({_OPENING_PATTERN})([^{{}}\[\]]*+)(.*+)"


class SplitStrategy(NamedTuple):
    """A separator to split a document on, and the outlines its chunks must match; ``_`` stands for valid content.

    ``usual`` is a fast-path regex for simple middle chunks, which bypass the parser. ``key`` and ``value``
    are replacement templates that build the entry's nodes from its capture groups; records have no ``key``.
    """

    separator: str
    middle: str
    first_and_last: Sequence[str]
    usual: str
    key: str | None
    value: str


SPLIT_STRATEGIES = (
    SplitStrategy(
        separator=",",
        middle="_",
        first_and_last=["{_ _}", '{"target":{_ _}}'],
        usual=_WHITESPACE_PATTERN.join(
            [
                r"\A",
                '(?=")' + _SIMPLE_SCALAR_PATTERN,
                ":",
                _SIMPLE_SCALAR_PATTERN,
                r"\z",
            ]
        ),
        key="=$1$2",
        value="=$3$4",
    ),
    SplitStrategy(
        separator="}",
        middle=",{_",
        first_and_last=["[{_ ]"],
        usual=_WHITESPACE_PATTERN.join(
            [
                r"\A",
                ",",
                r"\{",
                '"(transaction_id|id)"',
                ":",
                _SIMPLE_SCALAR_PATTERN,
                ",",
                '"target":',
                _SIMPLE_SCALAR_PATTERN,
                r"\z",
            ]
        ),
        key=None,
        value='{"=$1":"=$2$3","=target":"=$4$5"}',
    ),
)


def read_in_chunks(
    spark: SparkSession, path: str, file_paths: Sequence[str], strategy: SplitStrategy
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Try to read ``file_paths`` under ``path`` in chunks, using ``strategy``.

    Returns the entries (``file_path``, ``position``, ``key``, ``value``) and shapes (``file_path``,
    ``shape``) of the files that match the strategy, and the paths of those that do not.
    """
    scan = spark.read.text(path, lineSep=strategy.separator).filter(
        col("_metadata.file_path").isin(file_paths)
    )
    chunk = _parse_chunk(col("value"), strategy).alias("piece")
    chunks = with_line_numbers(
        scan.select(
            "_metadata.file_path",
            "_metadata.file_size",
            octet_length("value").alias("bytes"),
            chunk,
        )
    )
    files = stage(_validate_file_splits(chunks, strategy), "files")
    unmatched_paths = [
        row.file_path for row in files.filter("NOT fits").take(len(file_paths))
    ]
    entries = keyed_join(
        chunks.filter("contains(piece.outline, '_')"),
        files.filter("fits"),
        "file_path",
        "inner",
    )
    entries = entries.selectExpr(
        "file_path", "line_no - first AS position", "piece.entry.*", "piece.outline"
    )
    is_nested = col("outline").contains(":")
    is_object = col("key").isNotNull()
    shape = classify_shape(
        lit(True), lit(False), is_nested, is_object, first_element=col("value")
    )
    return (
        entries.drop("outline"),
        entries.filter("position = 0").select("file_path", shape.alias("shape")),
        unmatched_paths,
    )


def _parse_chunk(text: Column, strategy: SplitStrategy) -> Column:
    """Parse a chunk into a struct of its ``outline`` and its label ``entry``."""

    def build_chunk_struct(node: Column) -> Column:
        replacement = (
            when(node.isNull(), "?").when(node == "{}", "$1$3").otherwise("$1_$3")
        )
        outline = translate(
            regexp_replace(text, lit(_CHUNK_PATTERN), replacement), " \t\r\n", ""
        )
        entry = (
            get(json_text.object_entries(node), 0)
            if strategy.key
            else record_entry(node)
        )
        return struct(outline.alias("outline"), entry.alias("entry"))

    key = (
        regexp_replace(text, strategy.usual, strategy.key)
        if strategy.key
        else lit(None).cast("string")
    )
    fast_path_entry = struct(
        key.alias("key"),
        regexp_replace(text, strategy.usual, strategy.value).alias("value"),
    )
    fast_path_chunk = struct(
        lit(strategy.middle).alias("outline"), fast_path_entry.alias("entry")
    )
    object_text = concat(lit("{"), regexp_extract(text, _CHUNK_PATTERN, 2), lit("}"))
    return when(text.rlike(strategy.usual), fast_path_chunk).otherwise(
        apply_once(build_chunk_struct, json_text.parse(object_text))
    )


def _validate_file_splits(chunks: DataFrame, strategy: SplitStrategy) -> DataFrame:
    """Return, per ``file_path``, whether the strategy matches (``fits``) and the number of its ``first`` chunk."""
    outline_stats = chunks.groupBy("file_path", "file_size", "piece.outline").agg(
        count("*").alias("pieces"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        F.sum(col("bytes") + 1).alias("bytes"),
    )
    boundary_outlines = concat_ws(
        " ", min_by("outline", "first"), max_by("outline", "last")
    )
    non_middle_count = F.sum(
        when(col("outline") != strategy.middle, col("pieces")).otherwise(0)
    )
    # The text source drops a trailing separator at the end of a file, which only the byte count can detect.
    is_complete = F.sum("bytes") - 1 == F.max("file_size")
    is_valid_split = (
        boundary_outlines.isin(strategy.first_and_last)
        & (non_middle_count == 2)
        & is_complete
    )
    return outline_stats.groupBy("file_path").agg(
        is_valid_split.alias("fits"), F.min("first").alias("first")
    )
