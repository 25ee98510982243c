"""Spending and revenue reports for cardholders, cards and merchants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    try_divide,
    when,
)

from cardloom.functions.measures import (
    merchant_category,
    is_approved,
    to_money,
    sum_money,
    payment_month,
)
from cardloom.operators.ranking import top_per_group
from cardloom.operators.running import running_sum, with_running
from cardloom.operators.trailing import TrailingSum, trailing_totals
from cardloom.plans.enrichment import enrich
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder

MONTHS_PER_YEAR = 12
RECENT_ACTIVITY = {
    "rows_1h": TrailingSum("one", timedelta(hours=1)),
    "rows_24h": TrailingSum("one", timedelta(hours=24)),
    "amount_24h": TrailingSum("amount", timedelta(hours=24)),
}


def user_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each cardholder's monthly statement from approved payments across all their cards.

    ``running_net`` is the running total of monthly spend minus refunds, and ``income_share`` is the
    month's net spend divided by one twelfth of yearly income.
    """
    sources = SourceFolder(spark, source_dir)
    amount = col("amount")
    income = col("yearly_income")
    monthly_card_totals = (
        _get_posted_payments(sources)
        .groupBy("card_id", payment_month())
        .agg(
            count("*").alias("row_count"),
            F.sum(when(amount > 0, amount)).alias("spend"),
            F.sum(when(amount < 0, -amount)).alias("refunds"),
        )
    )
    statements = (
        enrich(
            monthly_card_totals,
            sources,
            ["user_id", "yearly_income", "user_found"],
            even_keys=True,
        )
        .filter("user_found")
        .groupBy("user_id", "tx_month", "yearly_income")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("card_count"),
            sum_money("spend").alias("spend"),
            sum_money("refunds").alias("refunds"),
        )
    )
    net_spend = col("spend") - col("refunds")
    return statements.withColumns(
        {
            "running_net": to_money(
                F.sum(net_spend).over(Window.partitionBy("user_id").orderBy("tx_month"))
            ),
            "income_share": try_divide(
                (MONTHS_PER_YEAR * net_spend).cast("double"), when(income > 0, income)
            ),
        }
    ).drop("yearly_income")


def card_limit_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the months in which a card exceeded its credit limit, and the first payment to exceed it.

    The balance resets to 0 each month, and refunds reduce it.
    """
    sources = SourceFolder(spark, source_dir)
    payments = _get_posted_payments(sources).select(
        "line_no", "card_id", "occurred_at", "amount", payment_month()
    )
    payments_with_limit = enrich(payments, sources, ["user_id", "credit_limit"]).filter(
        "credit_limit IS NOT NULL"
    )
    balances = with_running(
        payments_with_limit,
        ["card_id", "tx_month"],
        ["occurred_at", "line_no"],
        {"balance": running_sum("amount")},
    )
    is_over_limit = col("balance") > col("credit_limit")
    first_breach = F.min(when(is_over_limit, struct("occurred_at", "line_no")))
    return (
        balances.groupBy("card_id", "tx_month", "user_id", "credit_limit")
        .agg(
            first_breach["line_no"].alias("crossing_line_no"),
            first_breach["occurred_at"].alias("crossed_at"),
            count_if(is_over_limit).alias("rows_over"),
            to_money(F.max("balance")).alias("peak_balance"),
            sum_money().alias("closing_balance"),
        )
        .filter("rows_over > 0")
    )


def top_merchants_by_category(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """Rank each category's ``top`` merchants by approved net amount, with distinct cardholder counts."""
    sources = SourceFolder(spark, source_dir)
    sales = (
        sources[TRANSACTIONS]
        .filter(is_approved())
        .filter("merchant_id IS NOT NULL AND amount IS NOT NULL")
    )
    merchants = (
        enrich(sales, sources, ["user_id", "mcc_description"])
        .groupBy(merchant_category(), "merchant_id")
        .agg(
            sum_money().alias("net_amount"),
            count("*").alias("row_count"),
            count_distinct("user_id").alias("holder_count"),
        )
    )
    ranked = top_per_group(
        merchants,
        "category",
        [desc("net_amount"), asc("merchant_id")],
        top,
        "merchant_rank",
    )
    return ranked.select(
        "category",
        "merchant_rank",
        "merchant_id",
        "net_amount",
        "row_count",
        "holder_count",
    )


def holder_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the cardholder's trailing 1-hour and 24-hour activity, across all cards, to each transaction.

    Velocity rules use these metrics to detect spending bursts. Payments with the same timestamp are
    excluded from each other's windows.
    """
    sources = SourceFolder(spark, source_dir)
    payments = enrich(
        sources[TRANSACTIONS].filter("occurred_at IS NOT NULL"), sources, ["user_id"]
    )
    user_payments = payments.filter("user_id IS NOT NULL").selectExpr(
        "line_no", "user_id", "occurred_at", "amount", "1 AS one"
    )
    activity = trailing_totals(
        user_payments,
        row_id="line_no",
        key="user_id",
        time="occurred_at",
        totals=RECENT_ACTIVITY,
        previous_as="previous_at",
    )
    return activity.withColumn("amount_24h", to_money("amount_24h"))


def _get_posted_payments(sources: SourceFolder) -> DataFrame:
    """Return approved payments with the non-null card ID, timestamp and amount needed for a statement."""
    has_required_fields = (
        "card_id IS NOT NULL AND occurred_at IS NOT NULL AND amount IS NOT NULL"
    )
    return sources[TRANSACTIONS].filter(is_approved()).filter(has_required_fields)
