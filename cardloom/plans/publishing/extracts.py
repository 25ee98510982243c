"""CSV extracts of enriched transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from cardloom.functions.csv_text import csv_record
from cardloom.operators.running import with_row_numbers
from cardloom.operators.sizing import repartition_small_input
from cardloom.plans.enrichment import enrich
from cardloom.sinks.files import FileLayout, write_csv, write_lines
from cardloom.sources.catalog import LINE_NO, TRANSACTIONS
from cardloom.sources.csv_files import read_published_csv
from cardloom.sources.folder import SourceFolder
from cardloom.storage import resolve_output_path

EXTRACT_LOOKUP_COLUMNS = ("brand", "full_name", "address", "mcc_description")
RECORD_TRANSACTION_COLUMNS = ("id", "card_id", "amount", "mcc", "memo")
RECORD_LOOKUP_COLUMNS = ("target", "brand", "full_name", "mcc_description")


def unified_csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write enriched transactions to CSV and read them back with the same schema.

    All values round-trip exactly, except that empty strings are read back as null.
    """
    sources = SourceFolder(spark, source_dir)
    enriched = enrich(
        repartition_small_input(sources[TRANSACTIONS], LINE_NO),
        sources,
        EXTRACT_LOOKUP_COLUMNS,
    )
    path = resolve_output_path(spark, output_dir, "unified_extract.csv")
    write_csv(enriched, path)
    return read_published_csv(spark, path, enriched.schema)


def unified_ordered_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export enriched transactions as CSV records in source order, and return them numbered consecutively.

    Concatenating the part files in name order gives one CSV file; only the first has the header.
    ``single_file`` writes that file directly, using a single task.
    """
    sources = SourceFolder(spark, source_dir)
    columns = (*RECORD_TRANSACTION_COLUMNS, *RECORD_LOOKUP_COLUMNS)
    enriched = enrich(
        sources[TRANSACTIONS].select(LINE_NO, *RECORD_TRANSACTION_COLUMNS),
        sources,
        RECORD_LOOKUP_COLUMNS,
    )
    layout = FileLayout.SINGLE if single_file else FileLayout.ORDERED
    ordered = layout.arrange(enriched, LINE_NO).select(
        LINE_NO, csv_record(map(col, columns)).alias("csv_record")
    )
    records = with_row_numbers(ordered, "record_no").select(
        LINE_NO, "record_no", "csv_record"
    )

    header = lit(",".join(columns))
    if sources[TRANSACTIONS].isEmpty():
        lines = spark.range(0, 1, numPartitions=1).select(header)
    else:
        lines = records.select(
            concat_ws("\n", when(col("record_no") == 1, header), "csv_record")
        )
    write_lines(
        lines.toDF("line"),
        resolve_output_path(spark, output_dir, "ordered_extract.csv"),
    )
    return records
