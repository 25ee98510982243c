"""Data quality gate that quarantines deliveries with a low card match rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cardloom.operators.joins import keyed_join
from cardloom.operators.sizing import repartition_small_input
from cardloom.plans.enrichment import COLUMN_SOURCES, enrich
from cardloom.sinks.files import write_table, write_with_quarantine
from cardloom.sources.catalog import LABELS, LINE_NO, TRANSACTIONS
from cardloom.sources.folder import SourceFolder
from cardloom.storage import child, resolve_output_path

MATCH_FLAGS = ("card_found", "user_found", "mcc_found")
PUBLISHED_LOOKUP_COLUMNS = [
    name for name, source in COLUMN_SOURCES.items() if source is not LABELS
]


def delivery_quality_gate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_card_percent: int = 90,
) -> DataFrame:
    """Publish deliveries whose card match rate meets ``min_card_percent``, and quarantine the rest in full.

    Returns each delivery's match metrics and whether it was published. The metrics are written to
    ``report`` and the enriched transactions to ``rows``, in the same directory.
    """
    sources = SourceFolder(spark, source_dir)
    transactions = sources[TRANSACTIONS]
    output_path = resolve_output_path(spark, output_dir, "gated_deliveries")
    metrics = (
        enrich(
            transactions.select("line_no", "id", "card_id", "mcc", "delivered_on"),
            sources,
            MATCH_FLAGS,
        )
        .groupBy("delivered_on")
        .agg(
            count("*").alias("row_count"),
            count_if(col("id").isNull()).alias("null_ids"),
            *(
                count_if(flag).alias(flag.replace("_found", "_matches"))
                for flag in MATCH_FLAGS
            ),
        )
        .withColumn("card_match_rate", col("card_matches") / col("row_count"))
        .withColumn(
            "published",
            col("card_matches") * 100 >= col("row_count") * min_card_percent,
        )
    )
    report = write_table(metrics, child(output_path, "report"))

    failed_deliveries = report.filter("NOT published").select(
        "delivered_on", lit("too few card matches").alias("reason")
    )
    enriched = enrich(
        repartition_small_input(transactions, LINE_NO),
        sources,
        PUBLISHED_LOOKUP_COLUMNS,
    )
    flagged = keyed_join(enriched, failed_deliveries, "delivered_on").select(
        *enriched.columns, "reason"
    )
    write_with_quarantine(flagged, child(output_path, "rows"))
    return report
