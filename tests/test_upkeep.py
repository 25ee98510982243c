"""A table maintained through any number of incremental loads matches a single full load."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cardloom import SourceFolder, jobs
from cardloom.plans.upkeep.deliveries import DeliveryTable
from cardloom.plans.upkeep.revised_table import RevisedTable
from cardloom.plans.upkeep.upsert import DATASET, CurrentTransactions
from cardloom.sources.catalog import CARDS, LABELS, TRANSACTIONS, USERS, UnusableSource
from cardloom.storage import stage
from tests.awkward_bank import make_edge_case_tables, split_into_batches
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    list_part_files,
    get_physical_plan,
    read_job_sql,
    write_tables,
    write_texts,
)


def test_uncommitted_rows_from_interrupted_load_are_ignored(
    spark, awkward_bank, tmp_path, job_log
):
    sources = SourceFolder(spark, awkward_bank)
    transactions_df = sources[TRANSACTIONS]
    middle_delivery_df = transactions_df.filter(
        col("delivered_on") == date(2025, 3, 31)
    )

    def reopen_table():
        return DeliveryTable(spark, str(tmp_path))

    reopen_table().load(middle_delivery_df, sources)
    reopen_table().write_rows(transactions_df, sources)
    assert to_multiset(reopen_table().rows().select("line_no")) == to_multiset(
        middle_delivery_df.select("line_no")
    )
    reopen_table().load(transactions_df, sources)
    reopen_table().load(transactions_df, sources)
    assert "loaded already" in job_log.text
    assert to_multiset(reopen_table().rows().select("line_no")) == to_multiset(
        transactions_df.select("line_no")
    )
    assert [
        row.load_run
        for row in reopen_table().deliveries().orderBy("delivered_on").collect()
    ] == [3, 1, 3, 3]


def test_upsert_is_idempotent_and_order_independent(spark, awkward_bank, tmp_path):
    first_dir, second_dir = (
        write_tables(tmp_path / str(batch_index), make_edge_case_tables() | batch)
        for batch_index, batch in enumerate(split_into_batches([TRANSACTIONS], 2))
    )
    for source_dir in (second_dir, first_dir, second_dir):
        merged_df = jobs.merge_transactions(spark, source_dir, str(tmp_path))
    assert_matches_sql(merged_df, read_job_sql(jobs.unified_upsert), awkward_bank)
    quarantined_df = CurrentTransactions(spark, str(tmp_path / DATASET)).quarantined()
    assert_matches_sql(
        quarantined_df, "FROM card_transactions WHERE id IS NULL", awkward_bank
    )


@pytest.mark.parametrize(
    "job",
    [jobs.load_new_deliveries, jobs.merge_transactions, jobs.apply_source_changes],
)
def test_rejects_source_missing_ingestion_metadata_columns(spark, tmp_path, job):
    with pytest.raises(UnusableSource, match="no column line_no, delivered_on"):
        job(spark, write_texts(tmp_path, {"transactions.csv": "id,card_id\n1,2\n"}))


def test_reapplying_same_changes_writes_no_rows(spark, awkward_bank, tmp_path):
    sources = SourceFolder(spark, awkward_bank)
    table = RevisedTable(
        spark,
        str(tmp_path),
        ["line_no", "id", "card_id"],
        ["target", "user_id", "address"],
    )
    lookups = {source: sources[source] for source in (LABELS, CARDS, USERS)}
    table.apply({TRANSACTIONS: sources[TRANSACTIONS], **lookups})
    rows_before = to_multiset(table.rows())
    assert table.apply(lookups).isEmpty()
    assert to_multiset(table.rows()) == rows_before


@pytest.mark.parametrize("changes", [1, 80])
def test_changes_in_distant_key_ranges_skip_unaffected_files(
    spark, tmp_path, as_if_large, changes
):
    def make_source_df(source, ids, line_offset=0, **values):
        records = (
            {"line_no": line_offset + n, "id": n, "card_id": n, "user_id": n, **values}
            for n in ids
        )
        return make_df(spark, source.schema, records)

    table = RevisedTable(
        spark, str(tmp_path), ["line_no", "card_id"], ["brand", "address"]
    )
    table.apply(
        {
            source: make_source_df(source, range(800))
            for source in (TRANSACTIONS, CARDS, USERS)
        }
    )
    changed_card_ids = range(changes)
    changed_user_ids = range(800 - changes, 800)
    card_ids_by_file = {
        file: set(pq.read_table(file)[1].to_pylist())
        for file in list_part_files(tmp_path / "rows")
    }
    unaffected_files = [
        file
        for file, card_ids in card_ids_by_file.items()
        if card_ids.isdisjoint([*changed_card_ids, *changed_user_ids])
    ]
    for file in unaffected_files:
        # Corrupt the first Parquet page so that reading more than the footer fails.
        file.write_bytes(b"PAR1" + b"\xff" * 40 + file.read_bytes()[44:])
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    updates = {
        CARDS: make_source_df(CARDS, changed_card_ids, 1000, brand="new"),
        USERS: make_source_df(USERS, changed_user_ids, 1000, address="new"),
    }
    updated_rows = to_multiset(
        table.apply(updates).select("card_id", "brand", "address")
    )
    assert len(unaffected_files) > 4
    assert updated_rows == {(n, "new", None): 1 for n in changed_card_ids} | {
        (n, None, "new"): 1 for n in changed_user_ids
    }


def test_update_scans_stored_rows_once_for_all_changed_lookups(
    spark, tmp_path, either_size
):
    def make_source_df(source, *records):
        return make_df(
            spark,
            source.schema,
            ({"line_no": line_no, **record} for line_no, record in enumerate(records)),
        )

    table = RevisedTable(
        spark, str(tmp_path), ["line_no", "id", "card_id"], ["target", "brand"]
    )
    transactions = [
        {"id": 1, "card_id": 5},
        {"id": 1},
        {"card_id": 5},
        {"id": 2, "card_id": 6},
        {},
    ]
    table.apply(
        {
            TRANSACTIONS: make_source_df(TRANSACTIONS, *transactions),
            LABELS: make_source_df(LABELS),
            CARDS: make_source_df(CARDS),
        }
    )
    labels_df = make_source_df(LABELS, {"transaction_id": 1, "target": "1"}, {})
    cards_df = make_source_df(CARDS, {"id": 5, "brand": "new"}, {})
    with patch("cardloom.plans.upkeep.revised_table.stage", wraps=stage) as stage_spy:
        updated_df = table.apply({LABELS: labels_df, CARDS: cards_df}).select(
            "line_no", "target", "brand"
        )
    assert to_multiset(updated_df) == {
        (0, "1", "new"): 1,
        (1, "1", None): 1,
        (2, None, "new"): 1,
    }
    assert (
        get_physical_plan(stage_spy.call_args.args[0]).count(
            "FileScan parquet [line_no"
        )
        == 1
    )
