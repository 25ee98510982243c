"""Schemas, table names and file names of the enrichment pipeline's five sources."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

LINE_NO = "line_no"
# Ingestion metadata: these record when a row was received and are not part of its payload.
LOADER_COLUMNS = (LINE_NO, "delivered_on")
# Sources with more columns than this are rejected.
MAX_COLUMNS = 10_000


@dataclass(frozen=True, eq=False)
class Source:
    """An input dataset of the enrichment pipeline.

    Attributes:
        kind: Source type, used in messages and as the ``kind`` of a CSV export.
        table: Table name.
        key: Business key column.
        columns: Declared column names and types. ``line_no`` is the row's position in the feed.
        file_stems: Alternative file names, without extension, to look for in a source folder.
    """

    kind: str
    table: str
    key: str
    columns: Mapping[str, str]
    file_stems: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def content(self) -> list[str]:
        """The payload columns, which are identical between a resent row and its original."""
        return [name for name in self.columns if name not in LOADER_COLUMNS]


TRANSACTIONS = Source(
    kind="transactions",
    table="card_transactions",
    key="id",
    file_stems=("transactions_data",),
    columns={
        "line_no": "bigint",
        "id": "bigint",
        "card_id": "bigint",
        "occurred_at": "timestamp_ntz",
        "amount": "decimal(12,2)",
        "channel": "string",
        "merchant_id": "bigint",
        "city": "string",
        "mcc": "string",
        "status": "string",
        "memo": "string",
        "delivered_on": "date",
    },
)
LABELS = Source(
    kind="labels",
    table="fraud_labels",
    key="transaction_id",
    file_stems=("train_fraud_labels",),
    columns={
        "line_no": "bigint",
        "transaction_id": "bigint",
        "target": "string",
        "labelled_at": "timestamp_ntz",
    },
)
CARDS = Source(
    kind="cards",
    table="payment_cards",
    key="id",
    file_stems=("cards_data",),
    columns={
        "line_no": "bigint",
        "id": "bigint",
        "user_id": "bigint",
        "brand": "string",
        "card_type": "string",
        "credit_limit": "decimal(12,2)",
        "status": "string",
        "replaces_id": "bigint",
        "updated_at": "timestamp_ntz",
    },
)
USERS = Source(
    kind="users",
    table="card_users",
    key="id",
    file_stems=("users_data",),
    columns={
        "line_no": "bigint",
        "id": "bigint",
        "full_name": "string",
        "birth_year": "int",
        "address": "string",
        "city": "string",
        "email": "string",
        "yearly_income": "decimal(12,2)",
        "credit_score": "int",
        "updated_at": "timestamp_ntz",
    },
)
CODES = Source(
    kind="codes",
    table="mcc_codes",
    key="mcc",
    columns={"line_no": "bigint", "mcc": "string", "mcc_description": "string"},
)

LOOKUP_SOURCES = (LABELS, CARDS, USERS, CODES)
SOURCES = (TRANSACTIONS, *LOOKUP_SOURCES)


class UnusableSource(ValueError):
    """Raised when a source exists but cannot be read."""


class MissingSource(FileNotFoundError):
    """Raised when a source is not found in the source folder."""


def require_columns(
    path: str, actual_columns: Collection[str], required_columns: Collection[str]
) -> None:
    """Raise :class:`UnusableSource` if the source at ``path`` is missing any of ``required_columns``."""
    if missing_columns := [
        name for name in required_columns if name not in actual_columns
    ]:
        raise UnusableSource(f"{path} has no column {', '.join(missing_columns)}")
