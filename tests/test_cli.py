"""Tests that the CLI exposes every job and forwards its options."""

import json

import pytest

from cardloom.cli import main
from cardloom.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("cardloom.cli.build_session", lambda name, settings: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [job for job in JOBS if job.__name__ not in help_text] == []


def test_prints_report(awkward_bank, capsys):
    main(["join_key_skew", awkward_bank, "--top", "1"])
    assert capsys.readouterr().out.count("card_id") == 1


def test_missing_source_exits_with_error_message(tmp_path):
    with pytest.raises(
        SystemExit, match="fraud_by_category: there is no transactions file"
    ):
        main(["fraud_by_category", str(tmp_path)])


def test_reads_spec_file_and_saves_result(spark, awkward_bank, tmp_path):
    spec = {
        "fact": "orders",
        "columns": ["o_orderkey"],
        "lookups": [{"table": "customer", "on": "o_custkey"}],
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    result_path = str(tmp_path / "result")
    main(
        [
            "fusion_by_spec",
            awkward_bank,
            "--spec",
            str(tmp_path / "spec.json"),
            "--save-result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).columns == [
        "o_orderkey",
        "c_name",
        "c_nationkey",
    ]
