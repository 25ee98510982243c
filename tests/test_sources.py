"""Tests for reading CSV and JSON sources. All test data, including the malformed input, is synthetic."""

import itertools
import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from cardloom import SourceFolder
from cardloom.plans.ingest.labels import labels_json_lines_read
from cardloom.sources.catalog import (
    CARDS,
    CODES,
    LABELS,
    USERS,
    MissingSource,
    UnusableSource,
)
from cardloom.sources.csv_files import read_csv_as_text
from cardloom.sources.json_files import read_label_documents
from tests.support import (
    make_arrow_table,
    to_multiset,
    to_records,
    write_tables,
    write_texts,
)

TARGETS = {str(n): str(n % 2) for n in range(1, 121)}
RECORDS = [{"id": int(key), "target": target} for key, target in TARGETS.items()]
FLAT_DOCUMENTS = {
    "map": json.dumps(TARGETS)[:-1] + ', "1": 1.50, "01": null, "x": true}',
    "nested": json.dumps({"target": TARGETS}, indent=2) + "\r\n",
    "records": json.dumps(
        [*RECORDS, RECORDS[0], {"transaction_id": "7", "id": 8, "note": "é"}], indent=1
    ),
}
OTHER_DOCUMENTS = {
    "cut off": json.dumps(TARGETS)[:-1],
    "trailing comma": json.dumps(TARGETS) + ",",
    "trailing brace": json.dumps(RECORDS) + "}",
    "half nested": '{"target": ' + json.dumps(TARGETS),
    "two objects": json.dumps(TARGETS) + "," + json.dumps(TARGETS),
    "sibling": json.dumps({"target": TARGETS, "5": 1}),
    "commas in a string": json.dumps({**TARGETS, "7": 'a","8":"b', "9": "1"}),
    "nested value": json.dumps([*RECORDS, {"id": 1, "target": {"id": 2}}]),
    "nested twice": f'{{"target": {{"1": 1, "2": 2}}, "target": {json.dumps(TARGETS | {"3": [1, {"a": "],"}]})}}}',
    "wrapped list": json.dumps({"labels": RECORDS[:9], "4": "\\"}),
    "missing entry": json.dumps(RECORDS[:9]).replace("},", "},,", 1),
    "crossed brackets": '{"1": [1, 2}, "2": {"a": 1, "b": 2], "3": "'
    + "x" * 100
    + '"}',
    "padded": "[" + " " * 100 + "]",
}


def make_source_folder(spark, tmp_path, files, **options):
    return SourceFolder(spark, write_texts(tmp_path / "a folder", files), **options)


def test_csv_columns_are_mapped_to_schema_by_name(spark, tmp_path):
    text = '\ufeff Credit_Limit ,ID,colour\r\n12.50,7,"red,\n""dark"""\r\n,8\r\n'
    cards_df = make_source_folder(spark, tmp_path, {"cards_data.csv": text})[CARDS]
    assert cards_df.dtypes == [*CARDS.columns.items(), ("colour", "string")]
    assert to_multiset(
        cards_df.select("line_no", "id", "credit_limit", "brand", "colour")
    ) == Counter(
        [(1, 7, Decimal("12.50"), None, 'red,\n"dark"'), (2, 8, None, None, None)]
    )


def test_line_numbers_are_contiguous_across_splits_and_files(
    spark, tmp_path, tiny_splits
):
    id_ranges = {"a": range(1, 20), "b": range(20, 900), "c": range(900, 910)}
    files = {
        f"cards.csv/{name}.csv": "id\n" + "".join(f"{n}\n" for n in ids)
        for name, ids in id_ranges.items()
    }
    cards_df = make_source_folder(spark, tmp_path, files)[CARDS]
    assert to_multiset(cards_df.select("line_no", "id")) == Counter(
        (n, n) for n in range(1, 910)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("is_split", [True, False])
def test_cells_and_line_numbers_are_independent_of_input_splits(
    spark, tmp_path, request, line_end, is_split
):
    if is_split:
        request.getfixturevalue("tiny_splits")
    texts = [
        "".join(chars)
        for chars in itertools.product(["a", ",", '"', "\n", "\r", " "], repeat=3)
    ]
    rows = [(str(n), text, text) for n, text in enumerate([*texts, "1,2,3\n" * 300])]
    lines = [
        ",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in rows
    ]
    parts = {"a.csv": [*lines[:100], ""], "b.csv": lines[100:]}
    path = write_texts(
        tmp_path,
        {name: line_end.join(["Id,a.b,c", *part, ""]) for name, part in parts.items()},
    )

    df = read_csv_as_text(spark, path)
    assert df.columns == ["line_no", "id", "a.b", "c"]
    assert df.orderBy("line_no").collect() == [
        (line_no, *row) for line_no, row in enumerate(rows, 1)
    ]


def test_single_multiline_csv_is_parsed_in_parallel(
    spark, tmp_path, tiny_splits, as_if_large
):
    df = read_csv_as_text(
        spark,
        write_texts(tmp_path, {"a.csv": "memo\n" + '"two\nlines"\nplain\n' * 150}),
    )
    assert len(df.inputFiles()) > 4
    assert to_multiset(df.drop("line_no")) == {("two\nlines",): 150, ("plain",): 150}


def test_quoted_cell_supports_many_line_breaks(spark, tmp_path, job_log, either_size):
    memo = "\n".join(map(str, range(120_000)))
    df = read_csv_as_text(
        spark,
        write_texts(tmp_path, {"a.csv": f'id,memo,city\n1,"{memo}",A\n2,plain,B\n'}),
    )
    assert df.count() == 2
    assert df.orderBy("line_no").collect() == [
        (1, "1", memo, "A"),
        (2, "2", "plain", "B"),
    ]
    assert "stray quotes" not in job_log.text


@pytest.mark.parametrize(
    "memos", [['5" nail', "plain"], ['5" nail', "plain", '7" nail'], ['"open', "plain"]]
)
def test_stray_quotes_do_not_change_record_boundaries(spark, tmp_path, job_log, memos):
    df = read_csv_as_text(
        spark,
        write_texts(tmp_path, {"a.csv": "\n".join(["memo", *memos, '"two\r\nlines"'])}),
    )
    assert [row.memo for row in df.orderBy("line_no").collect()] == [
        *memos,
        "two\r\nlines",
    ]
    assert f"{len(memos) - 1} records in" in job_log.text


@pytest.mark.parametrize("text", ["[]", '{"target": {}}'])
def test_empty_label_document_returns_no_rows(spark, tmp_path, text):
    assert make_source_folder(spark, tmp_path, {"labels.json": text})[LABELS].isEmpty()


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("fraud_labels.csv", "id,target\n5,1\n6,0\n"),
        ("labels.json", '{"5": "0", "6": 0, "5": 1}'),
        ("labels.json", '{"target": {"5": "1",\n "6": "0"}}'),
        (
            "labels.json",
            '[{"transaction_id": "05", "target": 1}, {"id": 6, "target": "0"}]',
        ),
        ("labels.json", '{"id": 5, "target": 1}\n{"id": 6, "target": 0}\n'),
        (
            "labels.jsonl",
            '{"id": 5, "target": 1}\r\n\nnot json\n{"transaction_id": 6, "target": 0}',
        ),
    ],
)
def test_reads_labels_in_supported_formats(spark, tmp_path, name, text):
    labels_df = make_source_folder(spark, tmp_path, {name: text})[LABELS]
    assert to_multiset(labels_df.select("transaction_id", "target")) == Counter(
        [(5, "1"), (6, "0")]
    )


def test_label_lines_are_numbered_per_file(spark, tmp_path):
    files = {
        "labels.jsonl/a": '{"id": 1}\n\n{"id": "x"}\n',
        "labels.jsonl/b": '{"id"\n{"id": 2}',
    }
    records_df = labels_json_lines_read(spark, write_texts(tmp_path, files)).orderBy(
        "file_id", "record_no"
    )
    outcomes = [(row.record_no, row.outcome) for row in records_df.collect()]
    assert outcomes == [(1, "ok"), (3, "bad_key"), (1, "malformed"), (2, "ok")]


def test_chunked_json_read_matches_whole_file_read(
    spark, tmp_path, tiny_splits, monkeypatch
):
    files = {
        f"{name}.json": text
        for name, text in (FLAT_DOCUMENTS | OTHER_DOCUMENTS).items()
    }
    path = write_texts(tmp_path, files | {"small.json": '{"3": 1}'})
    documents = read_label_documents(spark, path)
    expected_labels = to_multiset(documents.labels())
    expected_shapes = to_multiset(documents.shapes())

    monkeypatch.setattr("cardloom.sources.json_files.LARGE_DOCUMENT_BYTES", 100)
    documents = read_label_documents(spark, path)
    assert documents.whole.count() == 1
    assert to_multiset(documents.shapes()) == expected_shapes
    assert to_multiset(documents.labels()) == expected_labels
    assert expected_labels.total() > 5 * len(TARGETS)


def test_extra_json_label_fields_pass_through(spark, tmp_path, job_log):
    text = '[{"id": 5, "labelled_at": "2025-03-09 02:30:00", "by": "a", "by": 1.50, "By": [1]}, {"id": "T1"}]'
    labels_df = make_source_folder(spark, tmp_path, {"labels.json": text})[LABELS]
    assert to_records(labels_df.drop("line_no")) == [
        {
            "transaction_id": 5,
            "target": None,
            "labelled_at": datetime(2025, 3, 9, 2, 30),
            "By": None,
            "by_2": "1.50",
        }
    ]
    assert "1 labels whose id is no integer" in job_log.text


def test_label_discovery_ignores_table_with_unrelated_schema(spark, tmp_path, job_log):
    write_tables(
        tmp_path / "a folder", {"labels": make_arrow_table("doc_id bigint", [(1,)])}
    )
    assert make_source_folder(spark, tmp_path, {}, optional=[LABELS])[LABELS].isEmpty()
    assert "Treating the labels as empty" in job_log.text
    assert (
        make_source_folder(spark, tmp_path, {"train_fraud_labels.json": "{}"})
        .locate(LABELS)
        .endswith(".json")
    )


def test_mcc_codes_use_latest_valid_version(spark, tmp_path):
    versions = {
        "1": '{"1": "old"}',
        "2": '{"0742": "x", "0742": "Vets"}',
        "3": '{"1": "cut',
    }
    codes_df = make_source_folder(
        spark,
        tmp_path,
        {f"mcc_codes.json/{name}.json": text for name, text in versions.items()},
    )[CODES]
    assert to_multiset(codes_df.drop("line_no")) == {("0742", "Vets"): 1}


@pytest.mark.parametrize(
    ("source", "name", "text", "problem"),
    [
        (CARDS, "cards.csv", "id, ID\n1,2\n", "names a column twice"),
        (
            CARDS,
            "cards.csv",
            "id,credit_limit\n1,1.50\n2,1.005\n",
            "line 2 of the cards, the credit_limit '1.005'",
        ),
        (CARDS, "cards.csv", "", "has no header"),
        (CARDS, "cards.csv", "number\n1\n", "no column id"),
        (LABELS, "labels.json", '{"5": "1", "6', "not valid JSON"),
        (LABELS, "labels.json", "", "not valid JSON"),
        (CODES, "codes.json", '["5411"]', "not a valid JSON object"),
    ],
)
def test_invalid_files_raise_descriptive_errors(
    spark, tmp_path, source, name, text, problem
):
    with pytest.raises(UnusableSource, match=problem):
        make_source_folder(spark, tmp_path, {name: text})[source]


def test_missing_source_raises_unless_optional(spark, tmp_path, job_log):
    with pytest.raises(MissingSource):
        SourceFolder(spark, tmp_path)[USERS]
    users_df = SourceFolder(spark, tmp_path, optional=[USERS])[USERS]
    assert users_df.dtypes == list(USERS.columns.items())
    assert users_df.isEmpty()
    assert "Treating the users as empty" in job_log.text
