"""Business rules, dimensions and measures shared across reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, substring_index

FRAUD_LABEL = "1"
GENUINE_LABEL = "0"
NULL_PLACEHOLDER = "N/A"
UNKNOWN_MONTH = "unknown"
TOTAL_LABEL = "ALL"
MONEY_TOTAL_TYPE = "decimal(22,2)"
NIGHT_ENDS_AT_HOUR = 6


def is_fraud() -> Column:
    """Return whether the row is labeled as fraud."""
    return col("target").eqNullSafe(FRAUD_LABEL)


def has_known_label() -> Column:
    """Return whether the row is labeled as either fraud or genuine."""
    return col("target").isin(GENUINE_LABEL, FRAUD_LABEL)


def is_approved() -> Column:
    """Return whether the payment was approved."""
    return col("status") == "approved"


def is_night() -> Column:
    """Return whether the payment occurred between midnight and ``NIGHT_ENDS_AT_HOUR`` (exclusive)."""
    return hour("occurred_at") < NIGHT_ENDS_AT_HOUR


def fill_null_with_placeholder(text: Column | str) -> Column:
    """Replace null ``text`` with a placeholder so that nulls get their own row in reports."""
    return coalesce(text, lit(NULL_PLACEHOLDER))


def merchant_category() -> Column:
    """Return the merchant category of an enriched transaction."""
    return fill_null_with_placeholder("mcc_description").alias("category")


def payment_month() -> Column:
    """Return the payment month, e.g. ``2025-03``, independent of the session time zone."""
    date_str = col("occurred_at").cast("date").cast("string")
    return coalesce(substring_index(date_str, "-", 2), lit(UNKNOWN_MONTH)).alias(
        "tx_month"
    )


def is_before(timestamp_col: str, cutoff: date) -> Column:
    """Return whether ``timestamp_col`` is before the start of the ``cutoff`` date, or false if it is null."""
    return col(timestamp_col).isNotNull() & (
        col(timestamp_col) < lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def to_money(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str = "amount") -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return to_money(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Aggregate partial counts into a total, or 0 if there are none."""
    return coalesce(F.sum(count), lit(0))
