"""Read a large JSON document of any shape, valid or not, in parallel.

The document is split into fragments at every comma. Running counts of quotes and brackets identify the
commas that separate entries in the top two nesting levels, and the fragments between those boundaries
are reassembled into chunks. Each chunk is padded into a standalone document with a placeholder entry
at each boundary, so the full document is valid if and only if every chunk is valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from cardloom.functions import json_text
from cardloom.functions.shaping import prevent_inlining
from cardloom.functions.text import count_occurrences
from cardloom.operators.joins import keyed_join
from cardloom.operators.running import (
    max_before,
    running_max,
    running_sum,
    with_running,
)
from cardloom.sources.catalog import LINE_NO
from cardloom.sources.label_files import (
    has_only_nesting_key,
    extract_items,
    classify_shape,
)
from cardloom.sources.text_files import with_line_numbers
from cardloom.storage import stage

# Maps the brackets open at a boundary comma to the (prefix, suffix) that pad a chunk into a complete document.
_JSON_PADDING = {
    "[": ("[0,", ",0]"),
    "{": ('{"":0,', ',"":0}'),
    "{{": ('{"":{"":0,', ',"":0}}'),
    "{[": ('{"":[0,', ",0]}"),
}
_FILE_ORDER_SPEC = (["file_path"], [LINE_NO])


def read_nested_in_chunks(
    spark: SparkSession, path: str, file_paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the entries and shapes of ``file_paths``, in the same format as :func:`.large_json.read_in_chunks`."""
    scan_df = spark.read.text(path, lineSep=",").filter(
        col("_metadata.file_path").isin(file_paths)
    )
    fragments_df = with_line_numbers(
        scan_df.selectExpr(
            "_metadata.file_path", "_metadata.file_size", "value AS text"
        )
    )
    fragments_df = stage(_with_open_brackets(fragments_df), "pieces")
    # The text source drops a trailing comma at the end of a file, which only a file size check can detect.
    is_complete = F.sum(octet_length("text") + 1) - 1 == F.max("file_size")
    is_balanced = max_by(
        expr("quotes % 2 = 0 AND braces = 0 AND brackets = 0"), LINE_NO
    )
    files_df = stage(
        fragments_df.groupBy("file_path").agg(
            (is_complete & is_balanced).alias("balanced")
        ),
        "files",
    )
    chunks_df = stage(
        _parse_parts(
            keyed_join(
                fragments_df, files_df.filter("balanced"), "file_path", "left_semi"
            )
        ),
        "parts",
    )

    item_start_line = when(size("items") > 0, col(LINE_NO))
    shape = classify_shape(
        valid=bool_and("valid"),
        empty=F.sum(size("items")) == 0,
        nested=bool_and(has_only_nesting_key(col("items")))
        & max_by(col("inner").isNotNull(), item_start_line),
        is_object=bool_and("is_object"),
        first_element=min_by(get("items", 0)["value"], LINE_NO),
    )
    shapes_df = stage(
        chunks_df.groupBy("file_path").agg(
            shape.alias("shape"), F.max(item_start_line).alias("last")
        ),
        "shapes",
    )
    selected_items = expr(
        "CASE WHEN shape != 'nested_map' THEN items WHEN line_no >= last THEN inner END"
    )
    selected_items = keyed_join(
        chunks_df, shapes_df.filter("shape != 'invalid'"), "file_path", "inner"
    ).select("file_path", LINE_NO, selected_items.alias("items"))
    counted_df = with_running(
        selected_items.dropna(),
        *_FILE_ORDER_SPEC,
        {"count": running_sum(size("items"))},
    )
    entries_df = counted_df.selectExpr(
        "file_path",
        "count - size(items) AS before",
        "posexplode(items) AS (place, item)",
    )
    return (
        entries_df.selectExpr("file_path", "before + place AS position", "item.*"),
        files_df.join(shapes_df, "file_path", "left").selectExpr(
            "file_path", "coalesce(shape, 'invalid') AS shape"
        ),
    )


def _with_open_brackets(fragments_df: DataFrame) -> DataFrame:
    """Add a running count of ``quotes``, and the nesting depth of ``braces`` and ``brackets`` after each fragment."""
    without_escapes = regexp_replace("text", r"\\.", "")
    quote_count = count_occurrences(without_escapes, '"')
    first = struct(-col(LINE_NO), col("text").rlike(r"\A\s*+\{").alias("is_object"))
    fragments_df = with_running(
        fragments_df,
        *_FILE_ORDER_SPEC,
        {"quotes": running_sum(quote_count), "first": running_max(first)},
    )
    with_opening_quote = concat(
        when((col("quotes") - quote_count) % 2 == 1, '"').otherwise(""), without_escapes
    )
    without_strings = regexp_replace(with_opening_quote, '"[^"]*+"?', "")
    depths = {
        name: running_sum(
            count_occurrences(without_strings, opening)
            - count_occurrences(without_strings, closing)
        )
        for name, (opening, closing) in {"braces": "{}", "brackets": "[]"}.items()
    }
    return with_running(fragments_df, *_FILE_ORDER_SPEC, depths)


def _parse_parts(fragments_df: DataFrame) -> DataFrame:
    """Reassemble fragments into chunks and parse each chunk.

    ``items`` holds the top-level items that start in the chunk. ``inner`` holds the members of its last
    top-level item that fall within the chunk.
    """
    open_brackets = expr("""CASE WHEN quotes % 2 = 1 THEN NULL
                WHEN NOT first.is_object THEN if(braces = 0 AND brackets = 1, '[', NULL)
                WHEN braces = 1 AND brackets = 0 THEN '{'
                WHEN braces = 2 AND brackets = 0 THEN '{{'
                WHEN braces = 1 AND brackets = 1 THEN '{[' END""")
    boundary = when(col("open").isNotNull(), struct(LINE_NO, "open"))
    fragments_df = with_running(
        fragments_df.withColumn("open", open_brackets),
        *_FILE_ORDER_SPEC,
        {"cut": max_before(boundary)},
    )
    chunks_df = fragments_df.groupBy("file_path", "cut").agg(
        F.min(LINE_NO).alias(LINE_NO),
        array_join(
            sort_array(collect_list(struct(LINE_NO, "text")))["text"], ","
        ).alias("text"),
        coalesce(F.max("open"), lit("")).alias("after"),
    )
    open_before = coalesce("cut.open", lit(""))
    open_after = col("after")
    node = col("node")
    outer = col("outer")
    padded_json = concat_ws(
        "", _get_json_padding(open_before, 0), "text", _get_json_padding(open_after, 1)
    )
    chunks_df = chunks_df.withColumn(
        "node", prevent_inlining(json_text.parse(padded_json))
    )
    chunks_df = chunks_df.withColumn(
        "outer",
        prevent_inlining(
            _trim_items(extract_items(node), lit(False), length(open_after) == 1)
        ),
    )
    inner = json_text.object_entries(try_element_at(outer, lit(-1))["value"])
    return chunks_df.withColumn("inner", prevent_inlining(inner)).select(
        "file_path",
        LINE_NO,
        node.isNotNull().alias("valid"),
        json_text.is_object(node).alias("is_object"),
        _trim_items(outer, open_before != "", lit(False)).alias("items"),
        _trim_items(
            col("inner"), (open_before == "{{") & (size(outer) == 1), open_after == "{{"
        ).alias("inner"),
    )


def _get_json_padding(open_brackets: Column, side: int) -> Column:
    return coalesce(
        *(
            when(open_brackets == brackets, padding[side])
            for brackets, padding in _JSON_PADDING.items()
        )
    )


def _trim_items(items: Column, drop_first: Column, drop_last: Column) -> Column:
    num_leading = drop_first.cast("int")
    num_trailing = drop_last.cast("int")
    return F.slice(
        items,
        num_leading + 1,
        greatest(size(items) - num_leading - num_trailing, lit(0)),
    )
