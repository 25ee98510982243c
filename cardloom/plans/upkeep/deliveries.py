"""Incremental, exactly-once loading of daily deliveries into the unified table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardloom.operators.joins import keyed_join
from cardloom.plans.enrichment import Sources, enrich
from cardloom.sinks.store import LOAD, Load, Store
from cardloom.sources.catalog import TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path

log = logging.getLogger(__name__)

TRANSACTION_COLUMNS = ("line_no", "id", "card_id", "amount", "delivered_on")
LOOKUP_COLUMNS = ("target", "user_id", "full_name", "mcc_description")

_ROWS_TABLE = "rows"
_DELIVERIES_TABLE = "deliveries"


class DeliveryTable:
    """Enriched rows stored at ``path``, with a persistent log of the loaded deliveries.

    A delivery is all transactions sharing a ``delivered_on`` date, and must be complete when passed in.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def load(self, transactions: DataFrame, lookups: Sources) -> None:
        """Enrich and append the deliveries in ``transactions`` that have not been committed yet."""
        load = self.write_rows(transactions, lookups)
        if load is None:
            log.info("All deliveries are loaded already.")
        else:
            self.complete(load)

    def write_rows(self, transactions: DataFrame, lookups: Sources) -> Load | None:
        """Write new deliveries and return the uncommitted load, or None if all are already loaded."""
        load = self.store.begin()
        if load.has(_DELIVERIES_TABLE):
            loaded_dates = load.appended(_DELIVERIES_TABLE).select("delivered_on")
            transactions = keyed_join(
                transactions, loaded_dates, "delivered_on", "left_anti"
            )
            min_date, max_date = transactions.agg(
                F.min("delivered_on"), F.max("delivered_on")
            ).first()
            if min_date is None:
                return None
            # Unlike the join, a range filter is pushed down, so the scan skips files from earlier deliveries.
            transactions = transactions.filter(
                col("delivered_on").between(min_date, max_date)
            )
        load.write(
            _ROWS_TABLE,
            enrich(
                transactions.select(*TRANSACTION_COLUMNS, "mcc"),
                lookups,
                LOOKUP_COLUMNS,
            ).drop("mcc"),
        )
        return load

    def complete(self, load: Load) -> None:
        """Log the deliveries written by ``load`` and commit it, making its rows visible."""
        written_df = load.read(_ROWS_TABLE, [load.number])
        load.write(
            _DELIVERIES_TABLE,
            written_df.groupBy("delivered_on").agg(count("*").alias("row_count")),
        )
        load.commit()

    def rows(self) -> DataFrame:
        """Return the rows of all committed deliveries, with the ``load_run`` that committed them."""
        return (
            self.store.view().appended(_ROWS_TABLE).withColumnRenamed(LOAD, "load_run")
        )

    def deliveries(self) -> DataFrame:
        """Return ``delivered_on``, ``row_count`` and ``load_run`` for each committed delivery."""
        return (
            self.store.view()
            .appended(_DELIVERIES_TABLE)
            .withColumnRenamed(LOAD, "load_run")
        )


def load_new_deliveries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new deliveries to the unified table and return the table.

    The job is safe to rerun after an interruption at any point: uncommitted rows are never visible.
    """
    sources = SourceFolder(spark, source_dir, tracked=[TRANSACTIONS])
    table = DeliveryTable(
        spark, resolve_output_path(spark, output_dir, "unified_deliveries")
    )
    table.load(sources[TRANSACTIONS], sources)
    return table.rows()
