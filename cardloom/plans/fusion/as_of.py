"""Point-in-time fusion using as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardloom.operators.as_of import as_of_join
from cardloom.sources.catalog import CARDS, TRANSACTIONS, USERS
from cardloom.sources.folder import SourceFolder

CARD_COLUMNS = {
    "user_id": "user_id",
    "credit_limit": "credit_limit",
    "status": "card_status",
    "updated_at": "card_updated_at",
}
USER_COLUMNS = {
    "city": "user_city",
    "credit_score": "credit_score",
    "updated_at": "user_updated_at",
}


def fusion_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each transaction to the card and cardholder records in effect when it occurred.

    Records dated after the transaction never leak into its row, so use this view for disputes
    and training data.
    """
    sources = SourceFolder(spark, source_dir)
    join_options = {"at": "occurred_at", "key": "id", "valid_from": "updated_at"}
    transactions = sources[TRANSACTIONS].select(
        "line_no", "id", "card_id", "occurred_at"
    )
    with_cards = as_of_join(
        transactions, sources[CARDS], on="card_id", columns=CARD_COLUMNS, **join_options
    )
    return as_of_join(
        with_cards, sources[USERS], on="user_id", columns=USER_COLUMNS, **join_options
    )
