"""Lookup join specifications and their key matching policies."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from cardloom.functions.text import to_cell_text, as_integer, empty_as_null

# Each policy normalizes a join key for comparison, given the type of the probe column.
KEY_POLICIES: Mapping[str, Callable[[Column, DataType], Column]] = {
    "typed": lambda key, probe_type: key.cast(probe_type),
    "lenient": lambda key, probe_type: key.try_cast(probe_type),
    "text": lambda key, _: key.cast("string"),
    "filled": lambda key, _: empty_as_null(key.cast("string")),
    "cell": lambda key, _: to_cell_text(key),
    "integer": lambda key, _: as_integer(key.cast("string")),
}
DUPLICATE_KEY_POLICIES = ("last", "all", "unique")


class FusionError(ValueError):
    """Raised when a lookup join configuration is invalid."""


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table and the settings for joining it to a fact table.

    Attributes:
        name: Identifies the lookup in ``via``, column prefixes and error messages.
        rows: The lookup table.
        key: The lookup table's join key column.
        on: The foreign key column, in the fact table or in the parent lookup ``via``.
        via: An earlier lookup to join through. Rows unmatched in that parent are unmatched here too.
        columns: The columns to add, or a mapping from them to output names. Defaults to all
            except ``key`` and ``order``.
        repeats: How to handle duplicate keys. ``last``: keep the row with the highest ``order``.
            ``all``: emit one row per match. ``unique``: assume unique keys and skip deduplication.
        order: The column that gives the read order, used to pick the latest row.
        keys: How keys are compared. ``typed``: cast the lookup key to the type of ``on``; a failed
            cast raises in ANSI mode. ``lenient``: like ``typed``, but a failed cast never matches.
            ``text``: as exact strings. ``filled``: like ``text``, but empty strings never match.
            ``cell``: like ``text``, but null is treated as an empty string. ``integer``: as
            integers if written as plain digits. Nulls match only under ``cell``.
        found: Name of a non-null boolean output column that flags matched rows.
        defaults: Values for the added columns in unmatched rows; nulls in matched rows stay null.
    """

    name: str
    rows: DataFrame
    key: str
    on: str
    via: str | None = None
    columns: Sequence[str] | Mapping[str, str] | None = None
    repeats: str = "last"
    order: str = "line_no"
    keys: str = "typed"
    found: str | None = None
    defaults: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise FusionError(
                f"Lookup {self.name!r} needs a name of letters, digits and underscores."
            )
        for value, allowed in (
            (self.repeats, DUPLICATE_KEY_POLICIES),
            (self.keys, KEY_POLICIES),
        ):
            if value not in allowed:
                raise FusionError(
                    f"Lookup {self.name}: {value!r} is not one of {', '.join(allowed)}."
                )

    @property
    def outputs(self) -> dict[str, str]:
        """Mapping from the selected lookup columns to their requested output names."""
        if isinstance(self.columns, Mapping):
            return dict(self.columns)
        if self.columns is None:
            return {
                name: name
                for name in self.rows.columns
                if name not in (self.key, self.order)
            }
        return {name: name for name in self.columns}

    def missing_link(
        self, fact_df: DataFrame, prior_lookups: Mapping[str, Lookup]
    ) -> str | None:
        """Return why this lookup cannot be joined to ``fact_df`` after ``prior_lookups``, or None if it can."""
        if self.key not in self.rows.columns:
            return f"it has no key column {self.key}"
        if self.via is not None and self.via not in prior_lookups:
            return f"it is reached through {self.via}, which is not available"
        probe_df = fact_df if self.via is None else prior_lookups[self.via].rows
        if self.on not in probe_df.columns:
            return f"there is no column {self.on} in {self.via or 'the fact table'}"
        return None


def validate_lookups(fact_df: DataFrame, lookups: Sequence[Lookup]) -> None:
    """Raise :class:`FusionError` for a duplicate lookup name, or a missing column or parent lookup."""
    prior_lookups: dict[str, Lookup] = {}
    for lookup in lookups:
        if lookup.name in prior_lookups:
            raise FusionError(f"Two lookups are named {lookup.name}.")
        if reason := lookup.missing_link(fact_df, prior_lookups):
            raise FusionError(f"Lookup {lookup.name}: {reason}.")
        required_cols = {
            *lookup.outputs,
            *([lookup.order] if lookup.repeats == "last" else []),
        }
        unknown_cols = (required_cols - set(lookup.rows.columns)) | (
            set(lookup.defaults) - set(lookup.outputs)
        )
        if unknown_cols:
            raise FusionError(
                f"Lookup {lookup.name}: unknown columns {', '.join(sorted(unknown_cols))}."
            )
        prior_lookups[lookup.name] = lookup


def find_usable_lookups(
    fact_df: DataFrame, lookups: Sequence[Lookup]
) -> tuple[list[Lookup], dict[str, str]]:
    """Return the joinable, non-empty lookups and the skip reasons for the rest, keyed by name."""
    usable_lookups: dict[str, Lookup] = {}
    skip_reasons: dict[str, str] = {}
    for lookup in lookups:
        if reason := lookup.missing_link(fact_df, usable_lookups):
            skip_reasons[lookup.name] = reason
        elif lookup.rows.isEmpty():
            skip_reasons[lookup.name] = "it has no rows"
        else:
            usable_lookups[lookup.name] = lookup
    return list(usable_lookups.values()), skip_reasons
