"""Risk control reports that flag payments for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cardloom.functions.measures import is_approved, to_money, sum_money
from cardloom.operators.as_of import as_of_join
from cardloom.operators.running import running_max, running_sum, with_running
from cardloom.plans.enrichment import get_latest_payments
from cardloom.sources.catalog import CARDS, LINE_NO, TRANSACTIONS
from cardloom.sources.folder import SourceFolder

CLOSED_STATUSES = ("blocked", "expired")


def closed_card_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cards with payments approved while the card was blocked or expired.

    Uses the card status as of each payment, so blocking a card does not flag its earlier payments.
    """
    sources = SourceFolder(spark, source_dir)
    payments = (
        sources[TRANSACTIONS]
        .filter(is_approved())
        .select(LINE_NO, "card_id", "occurred_at", "amount")
    )
    join_kwargs = {
        "on": "card_id",
        "at": "occurred_at",
        "key": "id",
        "valid_from": "updated_at",
    }
    return (
        as_of_join(
            payments, sources[CARDS], columns={"status": "card_status"}, **join_kwargs
        )
        .filter(col("card_status").isin(*CLOSED_STATUSES))
        .groupBy("card_id", "card_status")
        .agg(
            count("*").alias("row_count"),
            sum_money().alias("amount_total"),
            F.min("occurred_at").alias("first_use"),
            F.max("occurred_at").alias("last_use"),
        )
    )


def refund_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each approved refund to the card's most recent prior purchase at the same merchant.

    ``outcome`` is ``covered`` while cumulative refunds do not exceed the purchase amount, and otherwise
    ``exceeds_purchase`` or ``no_purchase``, both common signs of refund fraud. Transactions are deduplicated
    to their latest version, so a re-sent refund counts once. Timestamp ties are broken by ``line_no``.
    """
    keys = ["card_id", "merchant_id"]
    order_by = ["occurred_at", LINE_NO]
    payments = get_latest_payments(
        SourceFolder(spark, source_dir), *keys, "occurred_at", "amount", "status"
    )
    amount = col("amount")
    purchase = col("purchase")
    refunded = col("refunded")
    approved = payments.filter(is_approved()).select(*keys, *order_by, amount).dropna()
    latest_purchase = running_max(when(amount > 0, struct(*order_by, amount)))
    refunds = with_running(
        approved, keys, order_by, {"purchase": latest_purchase}
    ).filter(amount < 0)
    refunds = with_running(
        refunds, [*keys, "purchase"], order_by, {"refunded": running_sum(-amount)}
    )
    outcome = when(purchase.isNull(), "no_purchase").when(
        refunded > purchase["amount"], "exceeds_purchase"
    )
    return refunds.select(
        LINE_NO,
        *keys,
        "occurred_at",
        amount,
        purchase[LINE_NO].alias("purchase_line_no"),
        purchase["occurred_at"].alias("purchased_at"),
        purchase["amount"].alias("purchase_amount"),
        to_money(refunded).alias("refunded_so_far"),
        outcome.otherwise("covered").alias("outcome"),
    )
