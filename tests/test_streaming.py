"""Streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from cardloom import jobs
from cardloom.plans.enrichment import current_rows
from cardloom.sinks.store import Store
from cardloom.sources.catalog import (
    CARDS,
    LABELS,
    SOURCES,
    TRANSACTIONS,
    USERS,
    UnusableSource,
)
from cardloom.sources.folder import SourceFolder
from tests.awkward_bank import make_edge_case_tables, split_into_batches
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_part_files,
    make_source_table,
    read_job_sql,
    write_tables,
    write_texts,
)

STREAMED_SOURCES = {
    jobs.stream_card_lookup: [CARDS],
    jobs.stream_fusion: [TRANSACTIONS],
    jobs.stream_hourly_matches: [TRANSACTIONS],
    jobs.stream_drop_resent: [TRANSACTIONS],
    jobs.stream_label_join: [TRANSACTIONS, LABELS],
    jobs.stream_unified_upkeep: [TRANSACTIONS, LABELS, CARDS, USERS],
}
# Folders where append-mode jobs write their output as plain Parquet.
OUTPUT_FOLDERS = {
    jobs.stream_fusion: ["live_unified/rows"],
    jobs.stream_drop_resent: ["live_distinct/rows"],
    jobs.stream_label_join: ["live_label_pairs/pairs", "live_label_pairs/unlabelled"],
}


@pytest.fixture(params=STREAMED_SOURCES, ids=lambda job: job.__name__)
def job(request):
    return request.param


@pytest.fixture
def inbox(tmp_path, job):
    """Create a source folder with the job's static tables and no streaming input yet."""
    (static_tables,) = split_into_batches(
        [source for source in SOURCES if source not in STREAMED_SOURCES[job]], 1
    )
    write_tables(tmp_path / "in", static_tables)
    return tmp_path / "in"


def deliver(source_dir, batch, batch_name):
    for table_name, table in batch.items():
        (source_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(table, source_dir / "_upload")
        (source_dir / "_upload").rename(
            source_dir / f"{table_name}.parquet" / f"{batch_name}.parquet"
        )


def raise_simulated_failure(*_):
    raise RuntimeError("made-up failure")


def test_reads_partitioned_source_once_and_reuses_lookups(
    spark, tmp_path, as_if_large, monkeypatch
):
    tables = make_edge_case_tables()
    transactions = tables.pop(TRANSACTIONS.table)
    pq.write_to_dataset(
        transactions,
        tmp_path / "transactions_data.parquet",
        partition_cols=["delivered_on"],
    )
    progress, stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or stop(query),
    )
    with patch(
        "cardloom.plans.enrichment.current_rows", wraps=current_rows
    ) as lookup_spy:
        assert (
            jobs.stream_fusion(
                spark, write_tables(tmp_path, tables), files_per_batch=2
            ).count()
            == 300
        )
    assert (
        len(progress),
        sum(batch.numInputRows for batch in progress),
        lookup_spy.call_count,
    ) == (2, 300, 3)


def test_label_join_rewrites_only_affected_month_partitions(spark, tmp_path):
    def run_stream():
        return jobs.stream_label_join(spark, str(tmp_path), str(tmp_path / "out"))

    timestamps = {month: datetime(2025, month, 1) for month in (1, 2)}
    payments = make_source_table(
        TRANSACTIONS,
        *({"id": month, "occurred_at": ts} for month, ts in timestamps.items()),
    )
    deliver(tmp_path, {TRANSACTIONS.table: payments}, "first")
    run_stream()
    january_files = list_part_files(
        tmp_path / "out/live_label_pairs/unlabelled/tx_month=2025-01"
    )
    deliver(
        tmp_path,
        {
            LABELS.table: make_source_table(
                LABELS, {"transaction_id": 2, "labelled_at": timestamps[2]}
            )
        },
        "second",
    )
    assert sorted(run_stream().select("id", "label_line_no").collect()) == [
        (1, None),
        (2, 1),
    ]
    assert january_files and all(file.exists() for file in january_files)


def test_rejects_source_without_line_no_column(spark, tmp_path):
    write_tables(
        tmp_path,
        {CARDS.table: make_edge_case_tables()[CARDS.table].drop_columns("line_no")},
    )
    write_texts(tmp_path, {"transactions_data.csv": "id,card_id\n1,2\n"})
    for job in (jobs.stream_card_lookup, jobs.stream_drop_resent):
        with pytest.raises(UnusableSource, match="no column line_no"):
            job(spark, str(tmp_path))


def test_csv_files_can_be_streamed(spark, tmp_path):
    header = ",".join(CARDS.columns)
    lines = {
        "a": '2,7,1,"Blue, ""Gold""",,9.50,,,2025-03-09 02:30:00',
        "b": "1,7,1,Amber,,,,,2025-01-01 00:00:00.5",
    }
    source_dir = write_texts(
        tmp_path,
        {
            f"{CARDS.table}.csv/{name}": f"{header}\n{line}\n"
            for name, line in lines.items()
        },
    )
    (card,) = jobs.stream_card_lookup(spark, source_dir, files_per_batch=1).collect()
    assert (card.brand, card.updated_at, card.rows_seen) == (
        'Blue, "Gold"',
        datetime(2025, 3, 9, 2, 30),
        2,
    )


def test_streaming_csv_read_matches_batch_read(spark, tmp_path, tiny_splits):
    def run_stream(files):
        source_dir = write_texts(
            tmp_path / "in",
            {f"transactions_data.csv/{name}": text for name, text in files.items()},
        )
        return to_multiset(
            jobs.stream_drop_resent(spark, source_dir, str(tmp_path / "out")).select(
                *columns
            )
        )

    columns = ["id", "memo", "mcc"]
    assert not run_stream({"mcc=0742/empty": "", "mcc=0742/blank": "\r\n"})
    multi_split_csv = "line_no,id,memo\r\n" + "".join(
        f'{n},{n},"a\r\nb\rc"\r\n' for n in range(100)
    )
    streamed = run_stream(
        {
            "mcc=0742/copy [1] 5%": multi_split_csv,
            "mcc=5411/reordered": "MEMO,id,line_no\nlast,100,100\n",
        }
    )
    assert streamed == {
        **{(n, "a\r\nb\rc", "0742"): 1 for n in range(100)},
        (100, "last", "5411"): 1,
    }
    assert streamed == to_multiset(
        SourceFolder(spark, str(tmp_path / "in"))[TRANSACTIONS].select(*columns)
    )


def test_stream_rejects_precision_loss_and_recovers_after_file_is_fixed(
    spark, tmp_path
):
    def run_stream(name, record):
        source_dir = write_texts(
            tmp_path / "in",
            {f"cards_data.csv/{name}": f"line_no,id,credit_limit\n{record}\n"},
        )
        return to_multiset(
            jobs.stream_card_lookup(spark, source_dir, str(tmp_path / "out")).select(
                "credit_limit", "rows_seen"
            )
        )

    run_stream("first", "1,7,2.00")
    with pytest.raises(
        UnusableSource, match="line 2 of the cards, the credit_limit '1.005'"
    ):
        run_stream("second", "2,7,1.005")
    assert run_stream("second", "2,7,1.05") == {(Decimal("1.05"), 2): 1}


def test_running_stream_ingests_csv_files_until_one_is_invalid(spark, tmp_path):
    def deliver_csv(name, text):
        write_texts(tmp_path, {"_upload": text})
        (tmp_path / "_upload").rename(tmp_path / "cards_data.csv" / name)

    (tmp_path / "cards_data.csv").mkdir()
    store = Store(spark, str(tmp_path / "out/live_cards"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_card_lookup,
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            every_seconds=1,
        )
        try:
            deliver_csv("first", "line_no,id,brand\n1,7,Amber\n")
            deadline = time.monotonic() + 120
            while (
                not store.view().tags
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            deliver_csv("second", "id,brand\n7,Blue\n")
            with pytest.raises(UnusableSource, match="no column line_no"):
                future.result(timeout=120)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_multiset(store.view().current(CARDS.kind, CARDS.key).select("brand")) == {
        ("Amber",): 1
    }


def test_raises_when_committed_batches_have_no_checkpoint(
    spark, awkward_bank, tmp_path
):
    Store(spark, str(tmp_path / "live_cards")).begin("batch-0").commit()
    with pytest.raises(FileNotFoundError, match="_checkpoint is gone"):
        jobs.stream_card_lookup(spark, awkward_bank, str(tmp_path))


def test_processing_time_trigger_picks_up_new_files(spark, awkward_bank, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_card_lookup, spark, str(tmp_path), every_seconds=1
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_no, tables in enumerate(split_into_batches([CARDS], 2)):
                deliver(tmp_path, tables, str(batch_no))
                while (
                    query.isActive
                    and sum(batch.numInputRows > 0 for batch in query.recentProgress)
                    <= batch_no
                ):
                    time.sleep(0.1)
        finally:
            query.stop()
    assert_matches_sql(
        future.result(), read_job_sql(jobs.stream_card_lookup), awkward_bank
    )
