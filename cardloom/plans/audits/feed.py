"""Audit late-arriving records and corrections in the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, datediff, struct, when

from cardloom.functions.measures import to_money, sum_money, payment_month
from cardloom.operators.joins import keyed_join
from cardloom.operators.running import max_before, with_running
from cardloom.operators.sizing import with_measured_size
from cardloom.sources.catalog import LINE_NO, TRANSACTIONS
from cardloom.sources.folder import SourceFolder


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a histogram of days from payment to delivery for each payment month.

    ``share_delivered`` is the cumulative fraction of the month's rows delivered within ``days_late`` days. Use
    it to decide how long to wait before publishing a month and how long to keep reprocessing it.
    """
    transactions = SourceFolder(spark, source_dir)[TRANSACTIONS].filter(
        "occurred_at IS NOT NULL"
    )
    histogram = transactions.groupBy(
        payment_month(), datediff("delivered_on", "occurred_at").alias("days_late")
    ).agg(count("*").alias("row_count"), sum_money().alias("amount_total"))
    total_rows = F.sum("row_count")
    month_window = Window.partitionBy("tx_month")
    return histogram.withColumn(
        "share_delivered",
        total_rows.over(month_window.orderBy("days_late"))
        / total_rows.over(month_window),
    )


def transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each row that corrects an earlier row with the same id, along with the changed columns.

    Versions are ordered by delivery date, then ``line_no``; unchanged redeliveries are excluded.
    ``amount_change`` is the adjustment to apply to a ledger that recorded the previous version.
    """
    transactions = SourceFolder(spark, source_dir)[TRANSACTIONS]
    compared_columns = [
        name for name in TRANSACTIONS.content if name != TRANSACTIONS.key
    ]
    # Duplicate ids are rare, and finding them only requires scanning the id column.
    duplicate_ids = with_measured_size(
        transactions.groupBy("id").count().filter("count > 1").select("id"),
        "repeated-ids",
    )
    order_by = ["delivered_on", LINE_NO]
    versions = keyed_join(transactions, duplicate_ids, "id", "left_semi")
    versions = with_running(
        versions,
        ["id"],
        order_by,
        {"before": max_before(struct(*order_by, *compared_columns))},
    )

    previous = col("before")
    changed_columns = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(previous[name]), name)
            for name in compared_columns
        ),
    )
    return versions.filter(previous.isNotNull() & (changed_columns != "")).select(
        LINE_NO,
        "id",
        "delivered_on",
        previous[LINE_NO].alias("corrects_line_no"),
        changed_columns.alias("changed_columns"),
        to_money(to_money("amount") - to_money(previous["amount"])).alias(
            "amount_change"
        ),
    )
