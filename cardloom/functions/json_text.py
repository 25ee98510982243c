"""Strict, lossless parsing of JSON text with an unknown schema.

On its own, ``from_json`` accepts trailing text, normalizes numbers (``1.50`` becomes ``1.5``), and
cannot distinguish null from a missing field or a nested value from a string containing JSON.
:func:`parse` therefore encodes every scalar as a string with a marker prefix before calling
``from_json``. The result is a *node*, a string column containing

* ``=`` followed by the scalar's text, for a string, number or boolean (including object keys),
* ``null=`` for JSON null,
* marker-encoded JSON starting with ``{`` or ``[``, for an object or an array,
* SQL null, for invalid JSON or a missing field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from cardloom.functions.shaping import apply_once

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Leave bare literals before a colon unquoted, so that unquoted keys still fail to parse.
_SCALAR_PATTERN = (
    rf"{_STRING_PATTERN}|(?:({_NUMBER_PATTERN}|true|false)|(null))(?![ \t\r\n]*+:)"
)
_SCALAR_REPLACEMENT = '"$3=$1$2"'
_SCALAR_MARKER = "="
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NODE_ARRAY_TYPE = ArrayType(StringType())


def parse(text: Column) -> Column:
    """Parse ``text`` into a node. Return null unless it is exactly one valid JSON value."""
    encoded = regexp_replace(text, _SCALAR_PATTERN, _SCALAR_REPLACEMENT)
    # The unprefixed "end" sentinel is the second element only if nothing follows the JSON value.
    values = from_json(
        concat(lit("["), encoded, lit(',"end"]')),
        _NODE_ARRAY_TYPE,
        _STRICT_JSON_OPTIONS,
    )
    return apply_once(lambda pair: when(get(pair, 1) == "end", get(pair, 0)), values)


def is_object(node: Column) -> Column:
    """Return whether the node is a JSON object."""
    return node.startswith("{")


def is_list(node: Column) -> Column:
    """Return whether the node is a JSON array."""
    return node.startswith("[")


def scalar_text(node: Column) -> Column:
    """Return a string's value or the source text of a number or boolean, or null for other nodes."""
    return when(node.startswith(_SCALAR_MARKER), substr(node, lit(2)))


def object_entries(node: Column) -> Column:
    """Return ``key`` and ``value`` nodes in source order, including duplicate keys, or null for non-objects."""
    return when(
        is_object(node),
        map_entries(from_json(node, MapType(StringType(), StringType()))),
    )


def elements(node: Column) -> Column:
    """Return an array's element nodes, or null for non-arrays."""
    return when(is_list(node), from_json(node, _NODE_ARRAY_TYPE))


def extract_fields(node: Column, *names: str) -> Column:
    """Return a struct of the named field nodes, or null for non-objects. Duplicate keys use the last value."""
    encoded_schema = StructType(
        [StructField(_SCALAR_MARKER + name, StringType()) for name in names]
    )
    output_schema = StructType([StructField(name, StringType()) for name in names])
    return when(is_object(node), from_json(node, encoded_schema).cast(output_schema))
