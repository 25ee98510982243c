"""Tests for the jobs and the corpus pipeline on the shared test datasets."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardloom.llm import queries
from tests.llm.corpus import make_documents_df, make_edge_case_rows, get_token_ids
from tests.support import assert_matches_sql, make_df, to_records, read_job_sql


def read_column_by_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def run_stages(spark, data_dir, output_dir):
    chunks = to_records(corpus_pipeline.run(spark, str(data_dir), str(output_dir)))
    return [
        pq.read_table(output_dir / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ], chunks


def assert_all_packed(chunks, docs):
    actual, expected = Counter(), Counter()
    for chunk in chunks:
        actual[chunk["doc_id"]] += chunk["length"]
    for doc in docs:
        expected[doc["doc_id"]] += len(get_token_ids(doc["text"])) + 1
    assert actual == expected


@pytest.mark.parametrize("job", [queries.exact_copy_groups, queries.near_copy_groups])
def test_duplicate_groups_match_reference_sql(spark, medium_bank, job):
    assert_matches_sql(job(spark, medium_bank), read_job_sql(job), medium_bank)


def test_predicts_language_of_held_out_documents(spark, medium_bank):
    labels = read_column_by_id(medium_bank, "documents", "lang")
    held_out = to_records(
        queries.predicted_languages(spark, medium_bank).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)


def test_predicts_held_out_quality_for_both_classes(spark, medium_bank):
    labels = read_column_by_id(medium_bank, "labels", "quality")
    held_out = to_records(queries.quality_scores(spark, medium_bank).filter("held_out"))
    confusion_matrix = Counter(
        (labels[row["doc_id"]], row["predicted"])
        for row in held_out
        if row["doc_id"] in labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.93 * confusion_matrix.total()
    )
    assert confusion_matrix[0, 0] > confusion_matrix[0, 1]


def test_each_stage_consumes_previous_stage_output(spark, small_bank, tmp_path):
    input_rows = pq.read_table(f"{small_bank}/documents.parquet").to_pylist()
    (filtered, exact_deduped, near_deduped, mixed), chunks = run_stages(
        spark, small_bank, tmp_path
    )
    for before, after in (
        (input_rows, filtered),
        (filtered, exact_deduped),
        (exact_deduped, near_deduped),
    ):
        assert 0.75 * len(before) < len(after) < len(before)
        assert all(row in before for row in after)
    assert all(row in near_deduped for row in mixed)
    assert {mixed.count(row) for row in near_deduped} == {0, 1, 2, 3}
    assert_all_packed(chunks, mixed)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(make_edge_case_rows(), [11, 8, 8]), ([], [0, 0, 0])],
    ids=["odd rows", "no rows"],
)
def test_pipeline_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, rows, kept
):
    docs = make_documents_df(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id bigint, quality int", [(9005, 1), (None, 0)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    stages, chunks = run_stages(spark, tmp_path, tmp_path / "out")
    assert [len(stage) for stage in stages[:3]] == kept
    assert all(
        list(row) == docs.columns and row["kept"] == "theirs"
        for stage in stages
        for row in stage
    )
    assert_all_packed(chunks, stages[-1])
