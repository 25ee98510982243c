"""Join streaming transactions with their late-arriving labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.functions.measures import payment_month
from cardloom.operators.joins import keyed_join, prefilter_by_keys
from cardloom.sinks.files import replace_partitions, write_table
from cardloom.sinks.store import LOAD, Load, Store, Snapshot
from cardloom.sources.catalog import LABELS, TRANSACTIONS
from cardloom.storage import child, resolve_output_path, stage
from cardloom.streaming.inbox import FILES_PER_BATCH, Inbox, split_by_source

LABEL_WINDOW = timedelta(days=30)
TRANSACTION_COLUMNS = ("line_no", "id", "occurred_at", "amount")
LABEL_COLUMNS = ("label_line_no", "target", "labelled_at")
STREAMED_COLUMNS = {TRANSACTIONS: TRANSACTION_COLUMNS, LABELS: LABELS.columns}
# Tag for an empty load that marks a refresh of the unlabelled transactions table.
LISTED = "listed"


def stream_label_join(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every_seconds: int | None = None,
) -> DataFrame:
    """Left join transactions to the labels assigned within the following 30 days.

    A matched pair is appended once, when both sides have arrived. Since a matching label can arrive
    at any time, unmatched transactions are stored separately in ``unlabelled``, partitioned by
    transaction month. Only the affected partitions are refreshed at the end of a run. While the job
    is running, use :func:`get_unlabelled_transactions` to read the unmatched transactions.
    """
    store = Store(spark, resolve_output_path(spark, output_dir, "live_label_pairs"))
    inbox = Inbox(source_dir, store, files_per_batch)
    stream_df = inbox.read_together(STREAMED_COLUMNS)
    transactions_df = stream_df.select(f"{TRANSACTIONS.kind}.*")
    label_columns = (
        col(LABELS.kind)[name.removeprefix("label_")].alias(name)
        for name in LABEL_COLUMNS
    )
    pairs_df = stream_df.select(f"{TRANSACTIONS.kind}.*", *label_columns)
    for table, df in {"transactions": transactions_df, "pairs": pairs_df}.items():
        store.schemas[table] = df.select("*", payment_month()).schema
    inbox.run(
        stream_df,
        lambda batch_df, tag: _append_pairs(store.begin(tag), batch_df),
        every_seconds,
    )
    unlabelled_df = _refresh_unlabelled(store)
    return (
        store.view()
        .appended("pairs")
        .unionByName(unlabelled_df, allowMissingColumns=True)
        .select(*pairs_df.columns)
    )


def get_unlabelled_transactions(
    snapshot: Snapshot, partition_filter: Column | str = "true"
) -> DataFrame:
    """Return stored transactions with no matching label yet; ``partition_filter`` is a predicate on ``tx_month``."""
    matched_df = (
        snapshot.appended("pairs").filter(partition_filter).select("line_no").distinct()
    )
    transactions_df = (
        snapshot.appended("transactions").filter(partition_filter).drop(LOAD)
    )
    return keyed_join(transactions_df, matched_df, "line_no", "left_anti", left_hot={})


def _refresh_unlabelled(store: Store) -> DataFrame:
    """Overwrite the month partitions that have new transactions or pairs since the last refresh."""
    snapshot = store.view()
    path = child(store.path, "unlabelled")
    last_refresh_id = max(
        (load_id for load_id, tag in snapshot.tags.items() if tag == LISTED),
        default=None,
    )
    if last_refresh_id is None:
        write_table(get_unlabelled_transactions(snapshot), path, ["tx_month"])
    elif new_load_ids := [
        load_id for load_id in snapshot.tags if load_id > last_refresh_id
    ]:
        affected_months = _collect_months(
            snapshot.read("transactions", new_load_ids)
        ) | _collect_months(snapshot.read("pairs", new_load_ids))
        unlabelled_df = stage(
            get_unlabelled_transactions(
                snapshot, col("tx_month").isin(*affected_months)
            ),
            "unlabelled",
        )
        replace_partitions(unlabelled_df, path, ["tx_month"])
        for month in affected_months - _collect_months(unlabelled_df):
            write_table(
                unlabelled_df.drop("tx_month").limit(0),
                child(path, f"tx_month={month}"),
            )
    if last_refresh_id != max(snapshot.tags):
        store.begin(LISTED).commit()
    return store.spark.read.schema(store.schemas["transactions"]).parquet(path)


def _collect_months(df: DataFrame) -> set[str]:
    return {row.tx_month for row in df.select("tx_month").distinct().collect()}


def _append_pairs(load: Load, batch_df: DataFrame) -> None:
    """Join new transactions to all labels and existing transactions to new labels, and append the matches."""
    batch_by_source = split_by_source(batch_df)
    labels_df = (
        batch_by_source[LABELS]
        .filter("transaction_id IS NOT NULL AND labelled_at IS NOT NULL")
        .withColumnsRenamed({"line_no": "label_line_no", "transaction_id": "id"})
        .distinct()
    )
    existing_transactions_df = (
        load.appended("transactions") if load.has("transactions") else None
    )
    if load.has("labels"):
        existing_labels_df = prefilter_by_keys(
            load.appended("labels").select("label_line_no"), labels_df, "label_line_no"
        )
        labels_df = keyed_join(
            labels_df, existing_labels_df, "label_line_no", "left_anti", left_hot={}
        )
    new_labels_df = load.write("labels", labels_df)
    timestamped_df = batch_by_source[TRANSACTIONS].filter("occurred_at IS NOT NULL")
    new_transactions_df = load.write(
        "transactions", timestamped_df.select("*", payment_month()), "tx_month"
    )

    pairs_df = _join_within_window(
        new_transactions_df,
        prefilter_by_keys(
            load.appended("labels").drop(LOAD), new_transactions_df, "id"
        ),
    )
    if existing_transactions_df is not None:
        pairs_df = pairs_df.union(
            _join_within_window(
                prefilter_by_keys(existing_transactions_df, new_labels_df, "id"),
                new_labels_df,
            )
        )
    load.publish("pairs", pairs_df, "tx_month")
    load.commit()


def _join_within_window(transactions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    is_within_window = col("labelled_at").between(
        col("occurred_at"), col("occurred_at") + LABEL_WINDOW
    )
    joined_df = keyed_join(
        transactions_df, labels_df, "id", "inner", right_repeats=True
    )
    return joined_df.filter(is_within_window).select(
        *TRANSACTION_COLUMNS, *LABEL_COLUMNS, "tx_month"
    )
