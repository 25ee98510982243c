"""Tests for the output files written by the ingestion and publishing jobs."""

import itertools
from collections import Counter
from datetime import date

import pytest

from cardloom import jobs
from cardloom.sinks.files import write_csv
from cardloom.sources.catalog import CARDS, CODES, TRANSACTIONS, USERS
from cardloom.sources.csv_files import read_csv_as_text, read_published_csv
from tests.support import (
    to_multiset,
    make_df,
    concat_part_files,
    list_part_files,
    read_csv_parts,
    run_sql,
    make_source_table,
    write_tables,
)


def test_published_csv_is_readable_by_other_tools(spark, awkward_bank, tmp_path):
    jobs.unified_csv_round_trip(spark, awkward_bank, str(tmp_path))
    memos = Counter(
        (int(record["line_no"]), record["memo"]) for record in read_csv_parts(tmp_path)
    )
    assert memos == to_multiset(
        run_sql(
            "SELECT line_no, coalesce(memo, '') FROM card_transactions", awkward_bank
        )
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = [
        "a",
        ",",
        '"',
        "\\",
        " ",
        "\t",
        "\r",
        "\n",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    df = make_df(
        spark,
        "id bigint, a string, b string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    path = str(tmp_path / "texts")
    write_csv(df, path)
    assert to_multiset(read_published_csv(spark, path, df.schema)) == to_multiset(df)
    assert to_multiset(read_csv_as_text(spark, path).select("a", "b")) == to_multiset(
        df.drop("id")
    )
    assert Counter(
        (record["a"], record["b"]) for record in read_csv_parts(tmp_path)
    ) == to_multiset(df.drop("id"))


@pytest.mark.parametrize(
    ("bank", "single_file"),
    [("awkward_bank", False), ("awkward_bank", True), ("empty_bank", False)],
)
def test_ordered_part_files_concatenate_into_one_csv(
    spark, request, tmp_path, bank, single_file
):
    records_df = jobs.unified_ordered_export(
        spark, request.getfixturevalue(bank), str(tmp_path), single_file
    )
    lines = [row.csv_record for row in records_df.orderBy("record_no").collect()]
    header = "id,card_id,amount,mcc,memo,target,brand,full_name,mcc_description"
    assert concat_part_files(tmp_path) == "".join(
        line + "\n" for line in [header, *lines]
    )
    assert (len(list_part_files(tmp_path)) == 1) == (single_file or not lines)


def test_month_rebuild_overwrites_only_its_partition(spark, awkward_bank, tmp_path):
    def snapshot_files():
        return {(path, path.stat().st_mtime_ns) for path in list_part_files(tmp_path)}

    expected = to_multiset(jobs.publish_months(spark, awkward_bank, str(tmp_path)))
    for month in ("2025-03", "unknown"):
        files_before = snapshot_files()
        assert (
            to_multiset(jobs.publish_months(spark, awkward_bank, str(tmp_path), month))
            == expected
        )
        assert {path.parent.name for path, _ in files_before ^ snapshot_files()} == {
            f"tx_month={month}"
        }


def test_quality_gate_accepts_or_quarantines_entire_delivery(spark, tmp_path):
    good_day = date(2025, 1, 1)
    bad_day = date(2025, 1, 2)
    cards_by_day = {good_day: [1] * 9 + [2], bad_day: [1] * 8 + [None]}
    payments = [
        {"delivered_on": day, "card_id": card}
        for day, cards in cards_by_day.items()
        for card in cards
    ]
    rows = {TRANSACTIONS: payments, CARDS: [{"id": 1}], USERS: [], CODES: []}
    source_dir = write_tables(
        tmp_path / "in",
        {source.table: make_source_table(source, *rows[source]) for source in rows},
    )
    jobs.delivery_quality_gate(spark, source_dir, str(tmp_path))
    df = spark.read.parquet(str(tmp_path / "gated_deliveries" / "rows"))
    assert to_multiset(df.select("delivered_on", "verdict")) == {
        (good_day, "accepted"): 10,
        (bad_day, "quarantine"): 9,
    }


def test_csv_lines_are_loaded_or_quarantined_with_raw_text(
    spark, awkward_bank, tmp_path
):
    accepted = {
        row.line_no
        for row in jobs.csv_read_typed(spark, awkward_bank, str(tmp_path)).collect()
    }
    quarantined = spark.read.parquet(
        str(tmp_path / "branch_transactions" / "verdict=quarantine")
    ).collect()
    sql = "SELECT line_no, line FROM csv_lines JOIN csv_files USING (file_id) WHERE kind = 'transactions'"
    rejected = {
        line_no: line
        for line_no, line in to_multiset(run_sql(sql, awkward_bank))
        if line_no not in accepted
    }
    assert {row.line_no: row.raw_text for row in quarantined} == rejected
    assert {"quoting", "short", "long", "bad_id", "bad_amount"} <= {
        row.reason for row in quarantined
    }


def test_invalid_label_records_are_quarantined_with_raw_text(
    spark, awkward_bank, tmp_path
):
    jobs.labels_json_lines_read(spark, awkward_bank, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "label_records" / "verdict=quarantine")
    )
    assert {('{"id": 1', "malformed"), ("{}", "bad_key")} <= set(
        to_multiset(quarantine_df.select("raw_text", "reason"))
    )


def test_logs_count_of_skipped_label_files(spark, awkward_bank, job_log):
    shapes_df = jobs.label_file_shapes(spark, awkward_bank)
    skipped_count = shapes_df.filter(
        "shape IN ('invalid', 'empty', 'unusable')"
    ).count()
    jobs.labels_json_read(spark, awkward_bank)
    assert f"Passed over {skipped_count} unusable label files" in job_log.text
