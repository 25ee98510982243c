"""Tests for fusion job outputs and reports. All input files, including the malformed ones, are synthetic."""

import gzip
import re

import pytest

from cardloom import FusionError, jobs
from tests.support import (
    make_arrow_table,
    concat_part_files,
    list_part_files,
    to_records,
    write_tables,
    write_texts,
)

ARCHIVE = {
    "transactions_data.csv": 'id,card_id,amount,mcc,memo\n3,10,5.00,0742,"café, ""large"""\n1,99,-1.50,9,\n2,20,,,x\n',
    "cards_data.csv": "id,user_id,brand\n10,8,old\n20,6,Amber\n10,7,Blue\n",
    "users_data.csv": 'id,full_name,city\n7,Ada Example,Ely\n6,"Doe, Kim",Rye\n',
    "train_fraud_labels.json": '{"target": {"3": "1", "1": "0"}}',
    "mcc_codes.json": '{"0742": "Vets"}',
}


@pytest.fixture
def archive(tmp_path):
    def write_archive(overrides=None, name="archive"):
        texts = ARCHIVE | (overrides or {})
        return write_texts(
            tmp_path / name,
            {filename: text for filename, text in texts.items() if text is not None},
        )

    return write_archive


@pytest.fixture
def output(tmp_path):
    return tmp_path / "not" / "yet" / "there"


def test_empty_input_writes_header_only(spark, empty_bank, output):
    fused_df = jobs.fusion_unified(spark, empty_bank, str(output))
    assert concat_part_files(output) == ",".join(fused_df.columns) + "\n"


def test_run_report_gzips_same_output_to_under_half_the_size(
    spark, awkward_bank, tmp_path
):
    jobs.fusion_unified(spark, awkward_bank, str(tmp_path / "plain"), "single")
    jobs.fusion_run_report(spark, awkward_bank, str(tmp_path / "reported"), "single")
    uncompressed, compressed = (path.read_bytes() for path in list_part_files(tmp_path))
    assert len(compressed) < len(uncompressed) / 2
    assert gzip.decompress(compressed) == uncompressed


@pytest.mark.parametrize(
    "job",
    [
        jobs.fusion_overwrite,
        jobs.fusion_typed_suffix,
        jobs.fusion_of_available_sources,
        jobs.fusion_any_schema,
    ],
)
def test_writes_nothing_when_transactions_are_missing(
    spark, tmp_path, output, job_log, job
):
    assert job(spark, str(tmp_path), str(output)).isEmpty()
    assert not output.exists()
    assert "nothing was written" in job_log.text


def test_unknown_columns_pass_through_with_inferred_types(spark, archive, output):
    overrides = {
        "transactions_data.csv": "id,card_id,amount,mcc,rate\n3,10,$5.00,742,0.5\n",
        "cards_data.csv": "id,user_id,rate,pin.year\n10,7,3,2020\n",
    }
    assert to_records(
        jobs.fusion_any_schema(spark, archive(overrides), str(output))
    ) == [
        {
            "line_no": 1,
            "id": 3,
            "card_id": 10,
            "amount": "$5.00",
            "mcc": 742,
            "rate": 0.5,
            "target": 1,
        }
        | {
            "user_id": 7,
            "cards_rate": 3,
            "pin.year": 2020,
            "full_name": "Ada Example",
            "city": "Ely",
        }
        | {"mcc_description": "Vets"}
    ]


def test_handles_long_ids_mismatched_headers_and_extra_label_fields(spark, tmp_path):
    texts = {
        "transactions.csv/a": "id,card_id,note,Note\nT1,4000000000000000001,first,second\n",
        "transactions.csv/b": '"Card_Id","id",trace\n4000000000000000002,2,99000000000090000000011\n',
        "cards.csv": "id,brand\n4000000000000000001,Amber\n4000000000000000002,Blue\n",
        "labels.jsonl": '{"id": "T1", "target": 1, "reviewer": "Kim"}',
    }
    fused_df = jobs.fusion_any_schema(spark, write_texts(tmp_path, texts)).orderBy(
        "line_no"
    )
    assert fused_df.select(
        "id", "card_id", "note", "note_2", "trace", "brand", "reviewer"
    ).collect() == [
        ("T1", 4000000000000000001, "first", "second", None, "Amber", "Kim"),
        ("2", 4000000000000000002, None, None, "99000000000090000000011", "Blue", None),
    ]


def test_fuses_partner_files_with_quoted_headers(spark, tmp_path, job_log):
    files = [
        (1, "transactions", "id,card_id,Note,Note"),
        (2, "cards", '"Type, as issued","Id"'),
        (3, "labels", ""),
    ]
    lines = [
        (1, "T1,7700000000000000001,a,b"),
        (1, '2,"open'),
        (2, "debit,007700000000000000001"),
    ]
    lines += [
        (3, '{"id": "T1", "target": 0}'),
        (3, '{"id": "T1", "confidence": 9e-1}'),
        (3, '{"id": "T1", "tar'),
    ]
    tables = {
        "partner_files": make_arrow_table(
            "file_id bigint, kind string, header string", files
        ),
        "partner_lines": make_arrow_table(
            "line_no bigint, file_id bigint, line string", zip(range(6), *zip(*lines))
        ),
    }
    assert to_records(
        jobs.fusion_of_partner_files(spark, write_tables(tmp_path, tables))
    ) == [
        {
            "line_no": 0,
            "id": "T1",
            "card_id": 7700000000000000001,
            "note": "a",
            "note_2": "b",
        }
        | {"target": None, "confidence": 0.9, "type, as issued": "debit"}
    ]
    assert "1 of transactions" in job_log.text and "1 label lines" in job_log.text


def test_exports_with_different_headers_are_unioned_by_name(spark, awkward_bank):
    fused_df = jobs.fusion_any_schema(spark, awkward_bank)
    assert {"memo", "merchant_id", "holder", "city", "mcc_description"} <= set(
        fused_df.columns
    )
    headers_df = jobs.csv_line_faults(spark, awkward_bank).filter("fault = 'header'")
    expected = (
        jobs.csv_read_text(spark, awkward_bank)
        .join(headers_df, "line_no", "left_anti")
        .collect()
    )
    assert dict(fused_df.select("line_no", "memo").collect()) == {
        row.line_no: row.memo or None for row in expected
    }


@pytest.mark.parametrize(
    ("lookup", "problem"),
    [
        ({"columns": ["colour"]}, "unknown columns colour"),
        ({"on": "l_colour"}, "no column l_colour"),
        ({"columns": {"p_name": "L_PARTKEY"}}, "Two output columns"),
        ({"how": "inner"}, "not valid"),
    ],
)
def test_rejects_invalid_spec(spark, awkward_bank, lookup, problem):
    spec = {
        "fact": "lineitem",
        "lookups": [{"table": "part", "on": "l_partkey", **lookup}],
    }
    with pytest.raises(FusionError, match=problem):
        jobs.fusion_by_spec(spark, awkward_bank, spec)
